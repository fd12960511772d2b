SELECT pickup_day_of_week, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count,
       avg(fare_amount) AS avg_fare
FROM curated GROUP BY pickup_day_of_week, pickup_hour ORDER BY 1, 2
