SELECT trip_id, pickup_ts, trip_distance, fare_amount, trip_duration_minutes, pickup_hour
FROM curated ORDER BY trip_id, fare_amount, pickup_ts LIMIT 10
