SELECT trip_id, pickup_ts, fare_amount, CAST(NULL AS DOUBLE) AS tip_amount, total_amount
FROM conformed WHERE payment_type = 1
