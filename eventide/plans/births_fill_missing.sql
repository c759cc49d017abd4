-- Zero-filled birth inputs for records with a weight.
SELECT birth_id, coalesce(year, 0) AS year, coalesce(plurality, 0) AS plurality,
       CASE WHEN apgar_5min IS NULL OR apgar_5min = 99 THEN 0 ELSE apgar_5min END AS apgar_5min,
       coalesce(mother_age, 0) AS mother_age,
       CASE WHEN father_age IS NULL OR father_age = 99 THEN 0 ELSE father_age END AS father_age,
       CASE WHEN gestation_weeks IS NULL OR gestation_weeks = 99 THEN 0 ELSE gestation_weeks END AS gestation_weeks,
       coalesce(ever_born, 0) AS ever_born, CAST(coalesce(mother_married, false) AS INTEGER) AS married,
       weight_pounds
FROM births WHERE weight_pounds IS NOT NULL
