, per_cell AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, pickup_zone_id,
         CAST(count(*) AS BIGINT) AS trip_count, sum(fare_amount) AS total_fare
  FROM curated GROUP BY 1, 2
)
SELECT p.pickup_date, p.pickup_zone_id, z.borough, z.zone_name, p.trip_count, p.total_fare,
       p.trip_count / sum(p.trip_count) OVER (PARTITION BY p.pickup_date) AS share_of_day
FROM per_cell p LEFT JOIN taxi_zones z ON z.location_id = p.pickup_zone_id
