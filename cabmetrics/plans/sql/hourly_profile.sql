SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration
FROM curated GROUP BY pickup_hour ORDER BY pickup_hour
