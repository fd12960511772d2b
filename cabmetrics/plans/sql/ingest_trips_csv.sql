-- CSV drops parsed by position: line 1 of each file skipped, empty lines
-- skipped, double quotes around a field removed, bad or missing fields null.
, csv_fields AS (
  SELECT list_transform(string_split(line, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN x[2:-2] ELSE x END) AS f
  FROM trip_lines
  WHERE line_no > 1 AND line <> ''
), csv_trips AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS vendor_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') END AS dropoff_ts,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS passenger_count,
         CASE WHEN f[5] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS trip_distance,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS rate_code_id,
         CASE WHEN f[7] <> '' THEN f[7] END AS store_and_fwd_flag,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS pickup_zone_id,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS dropoff_zone_id,
         CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS payment_type,
         CASE WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[11] AS DOUBLE) END AS fare_amount,
         CASE WHEN f[12] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[12] AS DOUBLE) END AS extra,
         CASE WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[13] AS DOUBLE) END AS mta_tax,
         CASE WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[14] AS DOUBLE) END AS tip_amount,
         CASE WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[15], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[15] AS DOUBLE) END AS tolls_amount,
         CASE WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[16], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[16] AS DOUBLE) END AS improvement_surcharge,
         CASE WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[17], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[17] AS DOUBLE) END AS total_amount,
         CASE WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[18], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[18] AS DOUBLE) END AS congestion_surcharge
  FROM csv_fields
)
, csv_timed AS (
  SELECT *,
         CAST(floor(epoch_us(dropoff_ts) / 1e6) - floor(epoch_us(pickup_ts) / 1e6) AS BIGINT) AS gap_seconds
  FROM csv_trips
)
SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
       pickup_zone_id, dropoff_zone_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       gap_seconds / 60e0 AS trip_duration_minutes,
       CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS pickup_day_of_week,
       CASE WHEN gap_seconds / 60e0 > 0 THEN trip_distance / ((gap_seconds / 60e0) / 60e0) ELSE 0e0 END
         AS trip_speed_mph
FROM csv_timed
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts > pickup_ts
  AND gap_seconds <= 86400
  AND passenger_count BETWEEN 1 AND 8
  AND trip_distance > 0
  AND fare_amount BETWEEN 0 AND 500
