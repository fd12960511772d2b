SELECT pickup_hour, avg(fare_amount) AS avg_fare, CAST(count(*) AS BIGINT) AS trip_count,
       sum(fare_amount) AS total_revenue
FROM curated GROUP BY pickup_hour ORDER BY total_revenue DESC, pickup_hour
