-- 2-D bin counts of gestation and whole pounds, with the R-squared of the straight-line fit.
WITH b AS (SELECT * FROM births WHERE weight_pounds IS NOT NULL AND gestation_weeks IS NOT NULL AND gestation_weeks <> 99)
SELECT gestation_weeks, CAST(floor(weight_pounds) AS BIGINT) AS weight_bin, count(*) AS count,
       (SELECT regr_r2(weight_pounds, gestation_weeks) FROM b) AS r2
FROM b GROUP BY 1, 2
