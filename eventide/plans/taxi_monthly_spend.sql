-- Monthly spend by cleaned payment type (raw code when no code row matches).
SELECT strftime(t.pickup_datetime AT TIME ZONE 'UTC', '%Y-%m') AS date,
       coalesce(c.payment_clean, t.payment_type) AS type,
       CAST(round(sum(CAST(t.total_amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS amount
FROM taxi_trips t LEFT JOIN payment_codes c ON t.payment_type = c.raw_code
WHERE t.total_amount IS NOT NULL
GROUP BY 1, 2
