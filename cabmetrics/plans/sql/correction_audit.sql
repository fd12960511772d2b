, records AS (
  SELECT trip_id, received_at, vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance,
         rate_code_id, store_and_fwd_flag, pickup_zone_id, dropoff_zone_id, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge
  FROM conformed
), distinct_records AS (
  SELECT DISTINCT * FROM records
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY trip_id
           ORDER BY received_at DESC, vendor_id DESC NULLS LAST, pickup_ts DESC NULLS LAST,
                    dropoff_ts DESC NULLS LAST, passenger_count DESC NULLS LAST,
                    trip_distance DESC NULLS LAST, rate_code_id DESC NULLS LAST,
                    store_and_fwd_flag DESC NULLS LAST, pickup_zone_id DESC NULLS LAST,
                    dropoff_zone_id DESC NULLS LAST, payment_type DESC NULLS LAST,
                    fare_amount DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST,
                    tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
                    improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST,
                    congestion_surcharge DESC NULLS LAST) AS rn
  FROM distinct_records
)
SELECT l.trip_id,
       p.received_at AS previous_received_at, p.fare_amount AS previous_fare,
       p.total_amount AS previous_total,
       l.received_at AS latest_received_at, l.fare_amount AS latest_fare,
       l.total_amount AS latest_total,
       l.fare_amount - p.fare_amount AS fare_change
FROM ranked l JOIN ranked p ON p.trip_id = l.trip_id AND l.rn = 1 AND p.rn = 2
