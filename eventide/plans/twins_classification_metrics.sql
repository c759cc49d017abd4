-- Threshold metrics and log loss of the fixed twin score.
WITH s AS (SELECT CAST(plurality = 2 AS DOUBLE) AS y,
                  round(1 / (1 + exp(-(8 - 0.9 * weight_pounds - 0.1 * gestation_weeks))), 6) AS p
           FROM births
           WHERE plurality IS NOT NULL AND weight_pounds IS NOT NULL AND gestation_weeks IS NOT NULL
             AND gestation_weeks <> 99),
a AS (SELECT avg(CAST((p >= 0.5) = (y = 1) AS DOUBLE)) AS accuracy,
             sum(CASE WHEN p >= 0.5 AND y = 1 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) AS pp, sum(y) AS ap,
             avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
                   + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
      FROM s)
SELECT accuracy, CAST(tp AS DOUBLE) / nullif(pp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(ap, 0) AS recall,
       2 * (CAST(tp AS DOUBLE) / nullif(pp, 0)) * (CAST(tp AS DOUBLE) / nullif(ap, 0))
         / nullif(CAST(tp AS DOUBLE) / nullif(pp, 0) + CAST(tp AS DOUBLE) / nullif(ap, 0), 0) AS f1,
       log_loss
FROM a
