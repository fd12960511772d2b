SELECT trip_id, trip_distance, passenger_count, pickup_hour, pickup_day_of_week,
       trip_duration_minutes, pickup_zone_id, dropoff_zone_id, fare_amount,
       CASE WHEN pickup_day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
       trip_distance / (trip_duration_minutes / 60e0) AS trip_speed_mph
FROM curated
WHERE fare_amount > 0 AND fare_amount < 100
  AND trip_distance > 0 AND trip_distance < 50
  AND trip_duration_minutes > 1 AND trip_duration_minutes < 120
