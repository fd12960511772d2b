, per_zone AS (
  SELECT pickup_zone_id, CAST(count(*) AS BIGINT) AS trip_count
  FROM curated GROUP BY pickup_zone_id
)
SELECT CAST(row_number() OVER (ORDER BY p.trip_count DESC, p.pickup_zone_id) AS INTEGER) AS rank,
       p.pickup_zone_id, z.zone_name, p.trip_count
FROM per_zone p LEFT JOIN taxi_zones z ON z.location_id = p.pickup_zone_id
ORDER BY rank LIMIT 10
