, per_zone AS (
  SELECT pickup_zone_id, CAST(count(*) AS BIGINT) AS trip_count, sum(fare_amount) AS total_fare
  FROM curated GROUP BY pickup_zone_id
)
SELECT p.pickup_zone_id, z.borough, z.zone_name, p.trip_count, p.total_fare
FROM per_zone p LEFT JOIN taxi_zones z ON z.location_id = p.pickup_zone_id
