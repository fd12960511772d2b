SELECT CAST(pickup_ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trip_count,
       sum(fare_amount) AS total_fare, sum(total_amount) AS total_charged,
       avg(trip_duration_minutes) AS avg_duration
FROM curated GROUP BY 1 ORDER BY 1
