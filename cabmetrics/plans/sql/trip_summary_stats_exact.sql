, vals AS (
  SELECT 'trip_distance' AS column_name, trip_distance AS v FROM curated
  UNION ALL SELECT 'fare_amount', fare_amount FROM curated
  UNION ALL SELECT 'trip_duration_minutes', trip_duration_minutes FROM curated
  UNION ALL SELECT 'trip_speed_mph', trip_speed_mph FROM curated
  UNION ALL SELECT 'passenger_count', CAST(passenger_count AS DOUBLE) FROM curated
), ranked AS (
  SELECT column_name, v,
         row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM vals WHERE v IS NOT NULL
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min,
       min(v) FILTER (WHERE rn >= greatest(1, ceil(0.25e0 * n))) AS q25,
       min(v) FILTER (WHERE rn >= greatest(1, ceil(0.5e0 * n))) AS q50,
       min(v) FILTER (WHERE rn >= greatest(1, ceil(0.75e0 * n))) AS q75,
       max(v) AS max
FROM ranked GROUP BY column_name
