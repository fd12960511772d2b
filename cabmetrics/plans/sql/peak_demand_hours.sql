, per_hour AS (
  SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trip_count FROM curated GROUP BY pickup_hour
)
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_hour) AS INTEGER) AS rank,
       pickup_hour, lpad(CAST(pickup_hour AS VARCHAR), 2, '0') || ':00' AS hour_label, trip_count
FROM per_hour ORDER BY rank LIMIT 3
