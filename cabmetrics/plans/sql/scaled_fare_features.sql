, model_rows AS (
  SELECT trip_id, trip_distance, passenger_count, pickup_hour, pickup_day_of_week,
         trip_duration_minutes, pickup_zone_id, dropoff_zone_id, fare_amount,
         CASE WHEN pickup_day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
         trip_distance / (trip_duration_minutes / 60e0) AS trip_speed_mph
  FROM curated
  WHERE fare_amount > 0 AND fare_amount < 100
    AND trip_distance > 0 AND trip_distance < 50
    AND trip_duration_minutes > 1 AND trip_duration_minutes < 120
), deviations AS (
  SELECT stddev_samp(trip_distance) AS sd_trip_distance,
         stddev_samp(passenger_count) AS sd_passenger_count,
         stddev_samp(pickup_hour) AS sd_pickup_hour,
         stddev_samp(pickup_day_of_week) AS sd_pickup_day_of_week,
         stddev_samp(trip_duration_minutes) AS sd_trip_duration_minutes,
         stddev_samp(is_weekend) AS sd_is_weekend,
         stddev_samp(is_rush_hour) AS sd_is_rush_hour,
         stddev_samp(trip_speed_mph) AS sd_trip_speed_mph
  FROM model_rows
)
SELECT trip_id,
       CASE WHEN sd_trip_distance > 0 THEN trip_distance / sd_trip_distance ELSE 0e0 END AS s_trip_distance,
       CASE WHEN sd_passenger_count > 0 THEN passenger_count / sd_passenger_count ELSE 0e0 END AS s_passenger_count,
       CASE WHEN sd_pickup_hour > 0 THEN pickup_hour / sd_pickup_hour ELSE 0e0 END AS s_pickup_hour,
       CASE WHEN sd_pickup_day_of_week > 0 THEN pickup_day_of_week / sd_pickup_day_of_week ELSE 0e0 END AS s_pickup_day_of_week,
       CASE WHEN sd_trip_duration_minutes > 0 THEN trip_duration_minutes / sd_trip_duration_minutes ELSE 0e0 END AS s_trip_duration_minutes,
       CASE WHEN sd_is_weekend > 0 THEN is_weekend / sd_is_weekend ELSE 0e0 END AS s_is_weekend,
       CASE WHEN sd_is_rush_hour > 0 THEN is_rush_hour / sd_is_rush_hour ELSE 0e0 END AS s_is_rush_hour,
       CASE WHEN sd_trip_speed_mph > 0 THEN trip_speed_mph / sd_trip_speed_mph ELSE 0e0 END AS s_trip_speed_mph
FROM model_rows CROSS JOIN deviations
