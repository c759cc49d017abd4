-- The five most expensive trips.
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, trip_id) AS INTEGER) AS rank,
       trip_id, pickup_datetime, payment_type, total_amount
FROM taxi_trips WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, trip_id LIMIT 5
