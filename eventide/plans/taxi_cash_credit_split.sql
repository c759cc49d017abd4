-- Cash, credit and all other spend per month.
WITH t AS (
  SELECT strftime(t.pickup_datetime AT TIME ZONE 'UTC', '%Y-%m') AS date,
         coalesce(c.payment_clean, t.payment_type) AS type,
         CAST(t.total_amount AS DECIMAL(38, 10)) AS amount
  FROM taxi_trips t LEFT JOIN payment_codes c ON t.payment_type = c.raw_code
  WHERE t.total_amount IS NOT NULL)
SELECT date,
       CAST(round(sum(CASE WHEN type = 'Cash' THEN amount ELSE 0 END), 2) AS DOUBLE) AS cash,
       CAST(round(sum(CASE WHEN type = 'Credit' THEN amount ELSE 0 END), 2) AS DOUBLE) AS credit,
       CAST(round(sum(CASE WHEN type IN ('Cash', 'Credit') THEN 0 ELSE amount END), 2) AS DOUBLE) AS other
FROM t GROUP BY date
