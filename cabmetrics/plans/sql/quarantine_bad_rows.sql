SELECT trip_id, source_file, received_at,
       list_filter([
         CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'missing_time' END,
         CASE WHEN pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
                   AND (dropoff_ts <= pickup_ts OR gap_seconds > 86400) THEN 'bad_duration' END,
         CASE WHEN passenger_count IS NULL OR passenger_count NOT BETWEEN 1 AND 8 THEN 'bad_passengers' END,
         CASE WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance' END,
         CASE WHEN fare_amount IS NULL OR NOT (fare_amount BETWEEN 0 AND 500) THEN 'bad_fare' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM enriched
WHERE NOT coalesce(kept, false)
