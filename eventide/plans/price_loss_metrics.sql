-- Error measures of the fixed price formula, including log-absolute losses.
WITH t AS (SELECT target AS y, 22 + 8 * (rooms - 6.3) - 0.5 * (low_income_share - 12) AS p
           FROM listings WHERE rooms IS NOT NULL AND low_income_share IS NOT NULL AND target IS NOT NULL)
SELECT count(*) AS rows, avg((y - p) ^ 2) AS mse, avg(abs(y - p)) AS mae,
       avg(CASE WHEN y <> 0 THEN 100 * abs(y - p) / abs(y) END) AS mape,
       avg((ln(1 + greatest(y, 0)) - ln(1 + greatest(p, 0))) ^ 2) AS msle,
       avg(abs(ln(1 + greatest(1000 * y, 0)) - ln(1 + greatest(1000 * p, 0)))) AS mlae,
       avg((ln(1 + greatest(1000 * y, 0)) - ln(1 + greatest(1000 * p, 0))) ^ 2) AS mslae
FROM t
