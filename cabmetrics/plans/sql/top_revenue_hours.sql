, per_hour AS (
  SELECT pickup_hour, avg(fare_amount) AS avg_fare, CAST(count(*) AS BIGINT) AS trip_count,
         sum(fare_amount) AS total_revenue
  FROM curated GROUP BY pickup_hour
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pickup_hour) AS INTEGER) AS rank,
       pickup_hour, avg_fare, trip_count, total_revenue
FROM per_hour ORDER BY rank LIMIT 5
