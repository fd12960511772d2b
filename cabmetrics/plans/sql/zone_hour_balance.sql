, trip_ends AS (
  SELECT pickup_zone_id AS zone_id, hour(pickup_ts) AS hour_of_day, 1 AS pickups, 0 AS dropoffs FROM curated
  UNION ALL
  SELECT dropoff_zone_id, hour(dropoff_ts), 0, 1 FROM curated
), per_cell AS (
  SELECT zone_id, CAST(hour_of_day AS INTEGER) AS hour_of_day,
         CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs
  FROM trip_ends GROUP BY ALL
)
SELECT c.zone_id, c.hour_of_day, z.borough, z.zone_name, c.pickups, c.dropoffs, c.dropoffs - c.pickups AS net_arrivals
FROM per_cell c LEFT JOIN taxi_zones z ON z.location_id = c.zone_id
