SELECT trip_id, trip_duration_minutes,
       pickup_hour, pickup_day_of_week,
       CASE WHEN trip_duration_minutes > 0 THEN trip_speed_mph ELSE 0e0 END AS trip_speed_mph
FROM enriched
