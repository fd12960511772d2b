-- Shared definitions: the conformed feed, enriched feed rows and curated trips.
conformed AS (
  SELECT
    trip_id,
    CASE WHEN VendorID BETWEEN -2147483648 AND 2147483647 THEN CAST(VendorID AS INTEGER) END AS vendor_id,
    tpep_pickup_datetime AS pickup_ts,
    tpep_dropoff_datetime AS dropoff_ts,
    CASE WHEN NOT (CAST(passenger_count AS VARCHAR) ILIKE '%nan') AND passenger_count = floor(passenger_count)
              AND passenger_count BETWEEN -2147483648 AND 2147483647
         THEN CAST(passenger_count AS INTEGER) END AS passenger_count,
    trip_distance,
    CASE WHEN NOT (CAST(RatecodeID AS VARCHAR) ILIKE '%nan') AND RatecodeID = floor(RatecodeID)
              AND RatecodeID BETWEEN -2147483648 AND 2147483647
         THEN CAST(RatecodeID AS INTEGER) END AS rate_code_id,
    store_and_fwd_flag,
    CASE WHEN PULocationID BETWEEN -2147483648 AND 2147483647 THEN CAST(PULocationID AS INTEGER) END AS pickup_zone_id,
    CASE WHEN DOLocationID BETWEEN -2147483648 AND 2147483647 THEN CAST(DOLocationID AS INTEGER) END AS dropoff_zone_id,
    CASE WHEN payment_type BETWEEN -2147483648 AND 2147483647 THEN CAST(payment_type AS INTEGER) END AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge,
    source_file, received_at
  FROM trip_records
),
timed AS (
  SELECT *,
         CAST(floor(epoch_us(dropoff_ts) / 1e6) - floor(epoch_us(pickup_ts) / 1e6) AS BIGINT) AS gap_seconds
  FROM conformed
),
enriched AS (
  SELECT *,
         CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS pickup_day_of_week,
         gap_seconds / 60e0 AS trip_duration_minutes,
         CASE WHEN gap_seconds / 60e0 > 0 THEN trip_distance / ((gap_seconds / 60e0) / 60e0) ELSE 0e0 END
           AS trip_speed_mph,
         pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts > pickup_ts
           AND gap_seconds <= 86400
           AND passenger_count BETWEEN 1 AND 8
           AND trip_distance > 0
           AND fare_amount BETWEEN 0 AND 500 AS kept
  FROM timed
),
curated AS (
  SELECT trip_id, vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code_id,
         store_and_fwd_flag, pickup_zone_id, dropoff_zone_id, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, trip_duration_minutes, pickup_hour, pickup_day_of_week, trip_speed_mph
  FROM enriched
  WHERE kept
)
