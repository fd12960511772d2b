SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough,
       CAST(count(*) AS BIGINT) AS trip_count, avg(c.fare_amount) AS avg_fare
FROM curated c
LEFT JOIN taxi_zones pz ON pz.location_id = c.pickup_zone_id
LEFT JOIN taxi_zones dz ON dz.location_id = c.dropoff_zone_id
GROUP BY 1, 2
