-- Each trip's latest record before 2026-04-01 and its latest of all, both cleaned;
-- what differs between them in any column but the arrival time is a change.
, known AS (
  SELECT 'after' AS side, * FROM enriched
  UNION ALL
  SELECT 'before', * FROM enriched WHERE received_at < TIMESTAMP '2026-04-01'
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY trip_id, side
           ORDER BY received_at DESC, vendor_id DESC NULLS LAST, pickup_ts DESC NULLS LAST,
                    dropoff_ts DESC NULLS LAST, passenger_count DESC NULLS LAST,
                    trip_distance DESC NULLS LAST, rate_code_id DESC NULLS LAST,
                    store_and_fwd_flag DESC NULLS LAST, pickup_zone_id DESC NULLS LAST,
                    dropoff_zone_id DESC NULLS LAST, payment_type DESC NULLS LAST,
                    fare_amount DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST,
                    tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
                    improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST,
                    congestion_surcharge DESC NULLS LAST) AS rn
  FROM known
), latest AS (
  SELECT trip_id, side, ranked AS r FROM ranked WHERE rn = 1
), states AS (
  SELECT trip_id, r.received_at AS received_at, r.kept AS kept, side,
         {'vendor_id': r.vendor_id, 'pickup_ts': r.pickup_ts, 'dropoff_ts': r.dropoff_ts, 'passenger_count': r.passenger_count,
          'trip_distance': r.trip_distance, 'rate_code_id': r.rate_code_id, 'store_and_fwd_flag': r.store_and_fwd_flag,
          'pickup_zone_id': r.pickup_zone_id, 'dropoff_zone_id': r.dropoff_zone_id, 'payment_type': r.payment_type,
          'fare_amount': r.fare_amount, 'extra': r.extra, 'mta_tax': r.mta_tax, 'tip_amount': r.tip_amount,
          'tolls_amount': r.tolls_amount, 'improvement_surcharge': r.improvement_surcharge, 'total_amount': r.total_amount,
          'congestion_surcharge': r.congestion_surcharge, 'trip_duration_minutes': r.trip_duration_minutes,
          'pickup_hour': r.pickup_hour, 'pickup_day_of_week': r.pickup_day_of_week, 'trip_speed_mph': r.trip_speed_mph} AS t
  FROM latest
), changes AS (
  SELECT coalesce(a.trip_id, b.trip_id) AS trip_id, a.t AS t, a.received_at AS received_at,
         CASE WHEN b.trip_id IS NULL THEN 'insert' WHEN a.trip_id IS NULL THEN 'delete' ELSE 'update' END AS change_type
  FROM (SELECT * FROM states WHERE side = 'after' AND kept) a
  FULL JOIN (SELECT * FROM states WHERE side = 'before' AND kept) b ON a.trip_id = b.trip_id
  WHERE a.trip_id IS NULL OR b.trip_id IS NULL OR CAST(a.t AS VARCHAR) <> CAST(b.t AS VARCHAR)
)
SELECT trip_id, change_type, unnest(t), received_at FROM changes
