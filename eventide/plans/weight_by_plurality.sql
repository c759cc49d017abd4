-- Birth weight summary per plurality.
SELECT plurality, count(*) AS rows, min(weight_pounds) AS min,
       quantile_cont(weight_pounds, 0.25) AS q1, quantile_cont(weight_pounds, 0.5) AS median,
       quantile_cont(weight_pounds, 0.75) AS q3,
       CAST(round(CAST(avg(weight_pounds) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS mean,
       max(weight_pounds) AS max
FROM births GROUP BY plurality
