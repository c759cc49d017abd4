-- Share of non-null gestation values at or below each value.
WITH c AS (SELECT gestation_weeks, count(*) AS n FROM births WHERE gestation_weeks IS NOT NULL GROUP BY 1)
SELECT gestation_weeks, sum(n) OVER (ORDER BY gestation_weeks) / sum(n) OVER () AS share FROM c
