SELECT date_trunc('hour', pickup_ts) AS window_start,
       date_trunc('hour', pickup_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS trip_count, sum(fare_amount) AS total_fare
FROM curated GROUP BY 1, 2
