-- Fixed logistic twin score per eligible birth.
SELECT birth_id, CAST(plurality = 2 AS INTEGER) AS label,
       round(1 / (1 + exp(-(8 - 0.9 * weight_pounds - 0.1 * gestation_weeks))), 6) AS score
FROM births
WHERE plurality IS NOT NULL AND weight_pounds IS NOT NULL AND gestation_weeks IS NOT NULL AND gestation_weeks <> 99
