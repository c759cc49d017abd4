-- The published linear birth-weight model on every birth.
SELECT birth_id,
       11.82825946749738 - 0.0015478882184680862 * year - 2.1703912756511254 * plurality
       - 0.0007204416271249425 * apgar_5min + 0.011490472355621577 * mother_age
       - 0.0024906543152388157 * father_age + 0.010845982465606988 * gestation_weeks
       + 0.010980856659668442 * ever_born
       + CASE WHEN mother_married THEN 0.26494217739205655 ELSE 0 END AS prediction
FROM births
