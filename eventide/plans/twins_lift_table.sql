-- Positive rate per score decile over the base rate.
WITH s AS (SELECT birth_id, CAST(plurality = 2 AS INTEGER) AS y,
                  round(1 / (1 + exp(-(8 - 0.9 * weight_pounds - 0.1 * gestation_weeks))), 6) AS score
           FROM births
           WHERE plurality IS NOT NULL AND weight_pounds IS NOT NULL AND gestation_weeks IS NOT NULL
             AND gestation_weeks <> 99),
r AS (SELECT y, row_number() OVER (ORDER BY score DESC, birth_id) AS pos, count(*) OVER () AS n,
             sum(y) OVER () AS P FROM s)
SELECT CAST(ceil(10.0 * pos / n) AS INTEGER) AS decile, count(*) AS rows, CAST(sum(y) AS BIGINT) AS positives,
       sum(y) / count(*) AS rate, (sum(y) / count(*)) / (max(P) / max(n)) AS lift
FROM r GROUP BY 1
