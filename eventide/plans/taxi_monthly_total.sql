-- Monthly spend over all payment types.
SELECT strftime(pickup_datetime AT TIME ZONE 'UTC', '%Y-%m') AS date,
       CAST(round(sum(CAST(total_amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS amount
FROM taxi_trips WHERE total_amount IS NOT NULL
GROUP BY 1
