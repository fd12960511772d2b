-- Ordinary least squares with an intercept, solved from the normal equations:
-- the centred cross-products of the eight features and the fare are reduced
-- by Gauss-Jordan elimination, one step per feature (a_i_j is row i, column j;
-- column 9 is the fare).  The intercept follows from the means.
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
), model_means AS (
  SELECT count(*) AS n_rows, avg(fare_amount) AS m_y,
         avg(trip_distance) AS m_1,
         avg(passenger_count) AS m_2,
         avg(pickup_hour) AS m_3,
         avg(pickup_day_of_week) AS m_4,
         avg(trip_duration_minutes) AS m_5,
         avg(is_weekend) AS m_6,
         avg(is_rush_hour) AS m_7,
         avg(trip_speed_mph) AS m_8
  FROM model_rows
), step_0 AS (
  SELECT sum((trip_distance - m_1) * (trip_distance - m_1)) AS a_1_1,
         sum((trip_distance - m_1) * (passenger_count - m_2)) AS a_1_2,
         sum((trip_distance - m_1) * (pickup_hour - m_3)) AS a_1_3,
         sum((trip_distance - m_1) * (pickup_day_of_week - m_4)) AS a_1_4,
         sum((trip_distance - m_1) * (trip_duration_minutes - m_5)) AS a_1_5,
         sum((trip_distance - m_1) * (is_weekend - m_6)) AS a_1_6,
         sum((trip_distance - m_1) * (is_rush_hour - m_7)) AS a_1_7,
         sum((trip_distance - m_1) * (trip_speed_mph - m_8)) AS a_1_8,
         sum((trip_distance - m_1) * (fare_amount - m_y)) AS a_1_9,
         sum((passenger_count - m_2) * (trip_distance - m_1)) AS a_2_1,
         sum((passenger_count - m_2) * (passenger_count - m_2)) AS a_2_2,
         sum((passenger_count - m_2) * (pickup_hour - m_3)) AS a_2_3,
         sum((passenger_count - m_2) * (pickup_day_of_week - m_4)) AS a_2_4,
         sum((passenger_count - m_2) * (trip_duration_minutes - m_5)) AS a_2_5,
         sum((passenger_count - m_2) * (is_weekend - m_6)) AS a_2_6,
         sum((passenger_count - m_2) * (is_rush_hour - m_7)) AS a_2_7,
         sum((passenger_count - m_2) * (trip_speed_mph - m_8)) AS a_2_8,
         sum((passenger_count - m_2) * (fare_amount - m_y)) AS a_2_9,
         sum((pickup_hour - m_3) * (trip_distance - m_1)) AS a_3_1,
         sum((pickup_hour - m_3) * (passenger_count - m_2)) AS a_3_2,
         sum((pickup_hour - m_3) * (pickup_hour - m_3)) AS a_3_3,
         sum((pickup_hour - m_3) * (pickup_day_of_week - m_4)) AS a_3_4,
         sum((pickup_hour - m_3) * (trip_duration_minutes - m_5)) AS a_3_5,
         sum((pickup_hour - m_3) * (is_weekend - m_6)) AS a_3_6,
         sum((pickup_hour - m_3) * (is_rush_hour - m_7)) AS a_3_7,
         sum((pickup_hour - m_3) * (trip_speed_mph - m_8)) AS a_3_8,
         sum((pickup_hour - m_3) * (fare_amount - m_y)) AS a_3_9,
         sum((pickup_day_of_week - m_4) * (trip_distance - m_1)) AS a_4_1,
         sum((pickup_day_of_week - m_4) * (passenger_count - m_2)) AS a_4_2,
         sum((pickup_day_of_week - m_4) * (pickup_hour - m_3)) AS a_4_3,
         sum((pickup_day_of_week - m_4) * (pickup_day_of_week - m_4)) AS a_4_4,
         sum((pickup_day_of_week - m_4) * (trip_duration_minutes - m_5)) AS a_4_5,
         sum((pickup_day_of_week - m_4) * (is_weekend - m_6)) AS a_4_6,
         sum((pickup_day_of_week - m_4) * (is_rush_hour - m_7)) AS a_4_7,
         sum((pickup_day_of_week - m_4) * (trip_speed_mph - m_8)) AS a_4_8,
         sum((pickup_day_of_week - m_4) * (fare_amount - m_y)) AS a_4_9,
         sum((trip_duration_minutes - m_5) * (trip_distance - m_1)) AS a_5_1,
         sum((trip_duration_minutes - m_5) * (passenger_count - m_2)) AS a_5_2,
         sum((trip_duration_minutes - m_5) * (pickup_hour - m_3)) AS a_5_3,
         sum((trip_duration_minutes - m_5) * (pickup_day_of_week - m_4)) AS a_5_4,
         sum((trip_duration_minutes - m_5) * (trip_duration_minutes - m_5)) AS a_5_5,
         sum((trip_duration_minutes - m_5) * (is_weekend - m_6)) AS a_5_6,
         sum((trip_duration_minutes - m_5) * (is_rush_hour - m_7)) AS a_5_7,
         sum((trip_duration_minutes - m_5) * (trip_speed_mph - m_8)) AS a_5_8,
         sum((trip_duration_minutes - m_5) * (fare_amount - m_y)) AS a_5_9,
         sum((is_weekend - m_6) * (trip_distance - m_1)) AS a_6_1,
         sum((is_weekend - m_6) * (passenger_count - m_2)) AS a_6_2,
         sum((is_weekend - m_6) * (pickup_hour - m_3)) AS a_6_3,
         sum((is_weekend - m_6) * (pickup_day_of_week - m_4)) AS a_6_4,
         sum((is_weekend - m_6) * (trip_duration_minutes - m_5)) AS a_6_5,
         sum((is_weekend - m_6) * (is_weekend - m_6)) AS a_6_6,
         sum((is_weekend - m_6) * (is_rush_hour - m_7)) AS a_6_7,
         sum((is_weekend - m_6) * (trip_speed_mph - m_8)) AS a_6_8,
         sum((is_weekend - m_6) * (fare_amount - m_y)) AS a_6_9,
         sum((is_rush_hour - m_7) * (trip_distance - m_1)) AS a_7_1,
         sum((is_rush_hour - m_7) * (passenger_count - m_2)) AS a_7_2,
         sum((is_rush_hour - m_7) * (pickup_hour - m_3)) AS a_7_3,
         sum((is_rush_hour - m_7) * (pickup_day_of_week - m_4)) AS a_7_4,
         sum((is_rush_hour - m_7) * (trip_duration_minutes - m_5)) AS a_7_5,
         sum((is_rush_hour - m_7) * (is_weekend - m_6)) AS a_7_6,
         sum((is_rush_hour - m_7) * (is_rush_hour - m_7)) AS a_7_7,
         sum((is_rush_hour - m_7) * (trip_speed_mph - m_8)) AS a_7_8,
         sum((is_rush_hour - m_7) * (fare_amount - m_y)) AS a_7_9,
         sum((trip_speed_mph - m_8) * (trip_distance - m_1)) AS a_8_1,
         sum((trip_speed_mph - m_8) * (passenger_count - m_2)) AS a_8_2,
         sum((trip_speed_mph - m_8) * (pickup_hour - m_3)) AS a_8_3,
         sum((trip_speed_mph - m_8) * (pickup_day_of_week - m_4)) AS a_8_4,
         sum((trip_speed_mph - m_8) * (trip_duration_minutes - m_5)) AS a_8_5,
         sum((trip_speed_mph - m_8) * (is_weekend - m_6)) AS a_8_6,
         sum((trip_speed_mph - m_8) * (is_rush_hour - m_7)) AS a_8_7,
         sum((trip_speed_mph - m_8) * (trip_speed_mph - m_8)) AS a_8_8,
         sum((trip_speed_mph - m_8) * (fare_amount - m_y)) AS a_8_9
  FROM model_rows CROSS JOIN model_means
)
, step_1 AS (
  SELECT a_1_1 / a_1_1 AS a_1_1,
         a_1_2 / a_1_1 AS a_1_2,
         a_1_3 / a_1_1 AS a_1_3,
         a_1_4 / a_1_1 AS a_1_4,
         a_1_5 / a_1_1 AS a_1_5,
         a_1_6 / a_1_1 AS a_1_6,
         a_1_7 / a_1_1 AS a_1_7,
         a_1_8 / a_1_1 AS a_1_8,
         a_1_9 / a_1_1 AS a_1_9,
         a_2_1 - a_2_1 * a_1_1 / a_1_1 AS a_2_1,
         a_2_2 - a_2_1 * a_1_2 / a_1_1 AS a_2_2,
         a_2_3 - a_2_1 * a_1_3 / a_1_1 AS a_2_3,
         a_2_4 - a_2_1 * a_1_4 / a_1_1 AS a_2_4,
         a_2_5 - a_2_1 * a_1_5 / a_1_1 AS a_2_5,
         a_2_6 - a_2_1 * a_1_6 / a_1_1 AS a_2_6,
         a_2_7 - a_2_1 * a_1_7 / a_1_1 AS a_2_7,
         a_2_8 - a_2_1 * a_1_8 / a_1_1 AS a_2_8,
         a_2_9 - a_2_1 * a_1_9 / a_1_1 AS a_2_9,
         a_3_1 - a_3_1 * a_1_1 / a_1_1 AS a_3_1,
         a_3_2 - a_3_1 * a_1_2 / a_1_1 AS a_3_2,
         a_3_3 - a_3_1 * a_1_3 / a_1_1 AS a_3_3,
         a_3_4 - a_3_1 * a_1_4 / a_1_1 AS a_3_4,
         a_3_5 - a_3_1 * a_1_5 / a_1_1 AS a_3_5,
         a_3_6 - a_3_1 * a_1_6 / a_1_1 AS a_3_6,
         a_3_7 - a_3_1 * a_1_7 / a_1_1 AS a_3_7,
         a_3_8 - a_3_1 * a_1_8 / a_1_1 AS a_3_8,
         a_3_9 - a_3_1 * a_1_9 / a_1_1 AS a_3_9,
         a_4_1 - a_4_1 * a_1_1 / a_1_1 AS a_4_1,
         a_4_2 - a_4_1 * a_1_2 / a_1_1 AS a_4_2,
         a_4_3 - a_4_1 * a_1_3 / a_1_1 AS a_4_3,
         a_4_4 - a_4_1 * a_1_4 / a_1_1 AS a_4_4,
         a_4_5 - a_4_1 * a_1_5 / a_1_1 AS a_4_5,
         a_4_6 - a_4_1 * a_1_6 / a_1_1 AS a_4_6,
         a_4_7 - a_4_1 * a_1_7 / a_1_1 AS a_4_7,
         a_4_8 - a_4_1 * a_1_8 / a_1_1 AS a_4_8,
         a_4_9 - a_4_1 * a_1_9 / a_1_1 AS a_4_9,
         a_5_1 - a_5_1 * a_1_1 / a_1_1 AS a_5_1,
         a_5_2 - a_5_1 * a_1_2 / a_1_1 AS a_5_2,
         a_5_3 - a_5_1 * a_1_3 / a_1_1 AS a_5_3,
         a_5_4 - a_5_1 * a_1_4 / a_1_1 AS a_5_4,
         a_5_5 - a_5_1 * a_1_5 / a_1_1 AS a_5_5,
         a_5_6 - a_5_1 * a_1_6 / a_1_1 AS a_5_6,
         a_5_7 - a_5_1 * a_1_7 / a_1_1 AS a_5_7,
         a_5_8 - a_5_1 * a_1_8 / a_1_1 AS a_5_8,
         a_5_9 - a_5_1 * a_1_9 / a_1_1 AS a_5_9,
         a_6_1 - a_6_1 * a_1_1 / a_1_1 AS a_6_1,
         a_6_2 - a_6_1 * a_1_2 / a_1_1 AS a_6_2,
         a_6_3 - a_6_1 * a_1_3 / a_1_1 AS a_6_3,
         a_6_4 - a_6_1 * a_1_4 / a_1_1 AS a_6_4,
         a_6_5 - a_6_1 * a_1_5 / a_1_1 AS a_6_5,
         a_6_6 - a_6_1 * a_1_6 / a_1_1 AS a_6_6,
         a_6_7 - a_6_1 * a_1_7 / a_1_1 AS a_6_7,
         a_6_8 - a_6_1 * a_1_8 / a_1_1 AS a_6_8,
         a_6_9 - a_6_1 * a_1_9 / a_1_1 AS a_6_9,
         a_7_1 - a_7_1 * a_1_1 / a_1_1 AS a_7_1,
         a_7_2 - a_7_1 * a_1_2 / a_1_1 AS a_7_2,
         a_7_3 - a_7_1 * a_1_3 / a_1_1 AS a_7_3,
         a_7_4 - a_7_1 * a_1_4 / a_1_1 AS a_7_4,
         a_7_5 - a_7_1 * a_1_5 / a_1_1 AS a_7_5,
         a_7_6 - a_7_1 * a_1_6 / a_1_1 AS a_7_6,
         a_7_7 - a_7_1 * a_1_7 / a_1_1 AS a_7_7,
         a_7_8 - a_7_1 * a_1_8 / a_1_1 AS a_7_8,
         a_7_9 - a_7_1 * a_1_9 / a_1_1 AS a_7_9,
         a_8_1 - a_8_1 * a_1_1 / a_1_1 AS a_8_1,
         a_8_2 - a_8_1 * a_1_2 / a_1_1 AS a_8_2,
         a_8_3 - a_8_1 * a_1_3 / a_1_1 AS a_8_3,
         a_8_4 - a_8_1 * a_1_4 / a_1_1 AS a_8_4,
         a_8_5 - a_8_1 * a_1_5 / a_1_1 AS a_8_5,
         a_8_6 - a_8_1 * a_1_6 / a_1_1 AS a_8_6,
         a_8_7 - a_8_1 * a_1_7 / a_1_1 AS a_8_7,
         a_8_8 - a_8_1 * a_1_8 / a_1_1 AS a_8_8,
         a_8_9 - a_8_1 * a_1_9 / a_1_1 AS a_8_9
  FROM step_0
)
, step_2 AS (
  SELECT a_1_1 - a_1_2 * a_2_1 / a_2_2 AS a_1_1,
         a_1_2 - a_1_2 * a_2_2 / a_2_2 AS a_1_2,
         a_1_3 - a_1_2 * a_2_3 / a_2_2 AS a_1_3,
         a_1_4 - a_1_2 * a_2_4 / a_2_2 AS a_1_4,
         a_1_5 - a_1_2 * a_2_5 / a_2_2 AS a_1_5,
         a_1_6 - a_1_2 * a_2_6 / a_2_2 AS a_1_6,
         a_1_7 - a_1_2 * a_2_7 / a_2_2 AS a_1_7,
         a_1_8 - a_1_2 * a_2_8 / a_2_2 AS a_1_8,
         a_1_9 - a_1_2 * a_2_9 / a_2_2 AS a_1_9,
         a_2_1 / a_2_2 AS a_2_1,
         a_2_2 / a_2_2 AS a_2_2,
         a_2_3 / a_2_2 AS a_2_3,
         a_2_4 / a_2_2 AS a_2_4,
         a_2_5 / a_2_2 AS a_2_5,
         a_2_6 / a_2_2 AS a_2_6,
         a_2_7 / a_2_2 AS a_2_7,
         a_2_8 / a_2_2 AS a_2_8,
         a_2_9 / a_2_2 AS a_2_9,
         a_3_1 - a_3_2 * a_2_1 / a_2_2 AS a_3_1,
         a_3_2 - a_3_2 * a_2_2 / a_2_2 AS a_3_2,
         a_3_3 - a_3_2 * a_2_3 / a_2_2 AS a_3_3,
         a_3_4 - a_3_2 * a_2_4 / a_2_2 AS a_3_4,
         a_3_5 - a_3_2 * a_2_5 / a_2_2 AS a_3_5,
         a_3_6 - a_3_2 * a_2_6 / a_2_2 AS a_3_6,
         a_3_7 - a_3_2 * a_2_7 / a_2_2 AS a_3_7,
         a_3_8 - a_3_2 * a_2_8 / a_2_2 AS a_3_8,
         a_3_9 - a_3_2 * a_2_9 / a_2_2 AS a_3_9,
         a_4_1 - a_4_2 * a_2_1 / a_2_2 AS a_4_1,
         a_4_2 - a_4_2 * a_2_2 / a_2_2 AS a_4_2,
         a_4_3 - a_4_2 * a_2_3 / a_2_2 AS a_4_3,
         a_4_4 - a_4_2 * a_2_4 / a_2_2 AS a_4_4,
         a_4_5 - a_4_2 * a_2_5 / a_2_2 AS a_4_5,
         a_4_6 - a_4_2 * a_2_6 / a_2_2 AS a_4_6,
         a_4_7 - a_4_2 * a_2_7 / a_2_2 AS a_4_7,
         a_4_8 - a_4_2 * a_2_8 / a_2_2 AS a_4_8,
         a_4_9 - a_4_2 * a_2_9 / a_2_2 AS a_4_9,
         a_5_1 - a_5_2 * a_2_1 / a_2_2 AS a_5_1,
         a_5_2 - a_5_2 * a_2_2 / a_2_2 AS a_5_2,
         a_5_3 - a_5_2 * a_2_3 / a_2_2 AS a_5_3,
         a_5_4 - a_5_2 * a_2_4 / a_2_2 AS a_5_4,
         a_5_5 - a_5_2 * a_2_5 / a_2_2 AS a_5_5,
         a_5_6 - a_5_2 * a_2_6 / a_2_2 AS a_5_6,
         a_5_7 - a_5_2 * a_2_7 / a_2_2 AS a_5_7,
         a_5_8 - a_5_2 * a_2_8 / a_2_2 AS a_5_8,
         a_5_9 - a_5_2 * a_2_9 / a_2_2 AS a_5_9,
         a_6_1 - a_6_2 * a_2_1 / a_2_2 AS a_6_1,
         a_6_2 - a_6_2 * a_2_2 / a_2_2 AS a_6_2,
         a_6_3 - a_6_2 * a_2_3 / a_2_2 AS a_6_3,
         a_6_4 - a_6_2 * a_2_4 / a_2_2 AS a_6_4,
         a_6_5 - a_6_2 * a_2_5 / a_2_2 AS a_6_5,
         a_6_6 - a_6_2 * a_2_6 / a_2_2 AS a_6_6,
         a_6_7 - a_6_2 * a_2_7 / a_2_2 AS a_6_7,
         a_6_8 - a_6_2 * a_2_8 / a_2_2 AS a_6_8,
         a_6_9 - a_6_2 * a_2_9 / a_2_2 AS a_6_9,
         a_7_1 - a_7_2 * a_2_1 / a_2_2 AS a_7_1,
         a_7_2 - a_7_2 * a_2_2 / a_2_2 AS a_7_2,
         a_7_3 - a_7_2 * a_2_3 / a_2_2 AS a_7_3,
         a_7_4 - a_7_2 * a_2_4 / a_2_2 AS a_7_4,
         a_7_5 - a_7_2 * a_2_5 / a_2_2 AS a_7_5,
         a_7_6 - a_7_2 * a_2_6 / a_2_2 AS a_7_6,
         a_7_7 - a_7_2 * a_2_7 / a_2_2 AS a_7_7,
         a_7_8 - a_7_2 * a_2_8 / a_2_2 AS a_7_8,
         a_7_9 - a_7_2 * a_2_9 / a_2_2 AS a_7_9,
         a_8_1 - a_8_2 * a_2_1 / a_2_2 AS a_8_1,
         a_8_2 - a_8_2 * a_2_2 / a_2_2 AS a_8_2,
         a_8_3 - a_8_2 * a_2_3 / a_2_2 AS a_8_3,
         a_8_4 - a_8_2 * a_2_4 / a_2_2 AS a_8_4,
         a_8_5 - a_8_2 * a_2_5 / a_2_2 AS a_8_5,
         a_8_6 - a_8_2 * a_2_6 / a_2_2 AS a_8_6,
         a_8_7 - a_8_2 * a_2_7 / a_2_2 AS a_8_7,
         a_8_8 - a_8_2 * a_2_8 / a_2_2 AS a_8_8,
         a_8_9 - a_8_2 * a_2_9 / a_2_2 AS a_8_9
  FROM step_1
)
, step_3 AS (
  SELECT a_1_1 - a_1_3 * a_3_1 / a_3_3 AS a_1_1,
         a_1_2 - a_1_3 * a_3_2 / a_3_3 AS a_1_2,
         a_1_3 - a_1_3 * a_3_3 / a_3_3 AS a_1_3,
         a_1_4 - a_1_3 * a_3_4 / a_3_3 AS a_1_4,
         a_1_5 - a_1_3 * a_3_5 / a_3_3 AS a_1_5,
         a_1_6 - a_1_3 * a_3_6 / a_3_3 AS a_1_6,
         a_1_7 - a_1_3 * a_3_7 / a_3_3 AS a_1_7,
         a_1_8 - a_1_3 * a_3_8 / a_3_3 AS a_1_8,
         a_1_9 - a_1_3 * a_3_9 / a_3_3 AS a_1_9,
         a_2_1 - a_2_3 * a_3_1 / a_3_3 AS a_2_1,
         a_2_2 - a_2_3 * a_3_2 / a_3_3 AS a_2_2,
         a_2_3 - a_2_3 * a_3_3 / a_3_3 AS a_2_3,
         a_2_4 - a_2_3 * a_3_4 / a_3_3 AS a_2_4,
         a_2_5 - a_2_3 * a_3_5 / a_3_3 AS a_2_5,
         a_2_6 - a_2_3 * a_3_6 / a_3_3 AS a_2_6,
         a_2_7 - a_2_3 * a_3_7 / a_3_3 AS a_2_7,
         a_2_8 - a_2_3 * a_3_8 / a_3_3 AS a_2_8,
         a_2_9 - a_2_3 * a_3_9 / a_3_3 AS a_2_9,
         a_3_1 / a_3_3 AS a_3_1,
         a_3_2 / a_3_3 AS a_3_2,
         a_3_3 / a_3_3 AS a_3_3,
         a_3_4 / a_3_3 AS a_3_4,
         a_3_5 / a_3_3 AS a_3_5,
         a_3_6 / a_3_3 AS a_3_6,
         a_3_7 / a_3_3 AS a_3_7,
         a_3_8 / a_3_3 AS a_3_8,
         a_3_9 / a_3_3 AS a_3_9,
         a_4_1 - a_4_3 * a_3_1 / a_3_3 AS a_4_1,
         a_4_2 - a_4_3 * a_3_2 / a_3_3 AS a_4_2,
         a_4_3 - a_4_3 * a_3_3 / a_3_3 AS a_4_3,
         a_4_4 - a_4_3 * a_3_4 / a_3_3 AS a_4_4,
         a_4_5 - a_4_3 * a_3_5 / a_3_3 AS a_4_5,
         a_4_6 - a_4_3 * a_3_6 / a_3_3 AS a_4_6,
         a_4_7 - a_4_3 * a_3_7 / a_3_3 AS a_4_7,
         a_4_8 - a_4_3 * a_3_8 / a_3_3 AS a_4_8,
         a_4_9 - a_4_3 * a_3_9 / a_3_3 AS a_4_9,
         a_5_1 - a_5_3 * a_3_1 / a_3_3 AS a_5_1,
         a_5_2 - a_5_3 * a_3_2 / a_3_3 AS a_5_2,
         a_5_3 - a_5_3 * a_3_3 / a_3_3 AS a_5_3,
         a_5_4 - a_5_3 * a_3_4 / a_3_3 AS a_5_4,
         a_5_5 - a_5_3 * a_3_5 / a_3_3 AS a_5_5,
         a_5_6 - a_5_3 * a_3_6 / a_3_3 AS a_5_6,
         a_5_7 - a_5_3 * a_3_7 / a_3_3 AS a_5_7,
         a_5_8 - a_5_3 * a_3_8 / a_3_3 AS a_5_8,
         a_5_9 - a_5_3 * a_3_9 / a_3_3 AS a_5_9,
         a_6_1 - a_6_3 * a_3_1 / a_3_3 AS a_6_1,
         a_6_2 - a_6_3 * a_3_2 / a_3_3 AS a_6_2,
         a_6_3 - a_6_3 * a_3_3 / a_3_3 AS a_6_3,
         a_6_4 - a_6_3 * a_3_4 / a_3_3 AS a_6_4,
         a_6_5 - a_6_3 * a_3_5 / a_3_3 AS a_6_5,
         a_6_6 - a_6_3 * a_3_6 / a_3_3 AS a_6_6,
         a_6_7 - a_6_3 * a_3_7 / a_3_3 AS a_6_7,
         a_6_8 - a_6_3 * a_3_8 / a_3_3 AS a_6_8,
         a_6_9 - a_6_3 * a_3_9 / a_3_3 AS a_6_9,
         a_7_1 - a_7_3 * a_3_1 / a_3_3 AS a_7_1,
         a_7_2 - a_7_3 * a_3_2 / a_3_3 AS a_7_2,
         a_7_3 - a_7_3 * a_3_3 / a_3_3 AS a_7_3,
         a_7_4 - a_7_3 * a_3_4 / a_3_3 AS a_7_4,
         a_7_5 - a_7_3 * a_3_5 / a_3_3 AS a_7_5,
         a_7_6 - a_7_3 * a_3_6 / a_3_3 AS a_7_6,
         a_7_7 - a_7_3 * a_3_7 / a_3_3 AS a_7_7,
         a_7_8 - a_7_3 * a_3_8 / a_3_3 AS a_7_8,
         a_7_9 - a_7_3 * a_3_9 / a_3_3 AS a_7_9,
         a_8_1 - a_8_3 * a_3_1 / a_3_3 AS a_8_1,
         a_8_2 - a_8_3 * a_3_2 / a_3_3 AS a_8_2,
         a_8_3 - a_8_3 * a_3_3 / a_3_3 AS a_8_3,
         a_8_4 - a_8_3 * a_3_4 / a_3_3 AS a_8_4,
         a_8_5 - a_8_3 * a_3_5 / a_3_3 AS a_8_5,
         a_8_6 - a_8_3 * a_3_6 / a_3_3 AS a_8_6,
         a_8_7 - a_8_3 * a_3_7 / a_3_3 AS a_8_7,
         a_8_8 - a_8_3 * a_3_8 / a_3_3 AS a_8_8,
         a_8_9 - a_8_3 * a_3_9 / a_3_3 AS a_8_9
  FROM step_2
)
, step_4 AS (
  SELECT a_1_1 - a_1_4 * a_4_1 / a_4_4 AS a_1_1,
         a_1_2 - a_1_4 * a_4_2 / a_4_4 AS a_1_2,
         a_1_3 - a_1_4 * a_4_3 / a_4_4 AS a_1_3,
         a_1_4 - a_1_4 * a_4_4 / a_4_4 AS a_1_4,
         a_1_5 - a_1_4 * a_4_5 / a_4_4 AS a_1_5,
         a_1_6 - a_1_4 * a_4_6 / a_4_4 AS a_1_6,
         a_1_7 - a_1_4 * a_4_7 / a_4_4 AS a_1_7,
         a_1_8 - a_1_4 * a_4_8 / a_4_4 AS a_1_8,
         a_1_9 - a_1_4 * a_4_9 / a_4_4 AS a_1_9,
         a_2_1 - a_2_4 * a_4_1 / a_4_4 AS a_2_1,
         a_2_2 - a_2_4 * a_4_2 / a_4_4 AS a_2_2,
         a_2_3 - a_2_4 * a_4_3 / a_4_4 AS a_2_3,
         a_2_4 - a_2_4 * a_4_4 / a_4_4 AS a_2_4,
         a_2_5 - a_2_4 * a_4_5 / a_4_4 AS a_2_5,
         a_2_6 - a_2_4 * a_4_6 / a_4_4 AS a_2_6,
         a_2_7 - a_2_4 * a_4_7 / a_4_4 AS a_2_7,
         a_2_8 - a_2_4 * a_4_8 / a_4_4 AS a_2_8,
         a_2_9 - a_2_4 * a_4_9 / a_4_4 AS a_2_9,
         a_3_1 - a_3_4 * a_4_1 / a_4_4 AS a_3_1,
         a_3_2 - a_3_4 * a_4_2 / a_4_4 AS a_3_2,
         a_3_3 - a_3_4 * a_4_3 / a_4_4 AS a_3_3,
         a_3_4 - a_3_4 * a_4_4 / a_4_4 AS a_3_4,
         a_3_5 - a_3_4 * a_4_5 / a_4_4 AS a_3_5,
         a_3_6 - a_3_4 * a_4_6 / a_4_4 AS a_3_6,
         a_3_7 - a_3_4 * a_4_7 / a_4_4 AS a_3_7,
         a_3_8 - a_3_4 * a_4_8 / a_4_4 AS a_3_8,
         a_3_9 - a_3_4 * a_4_9 / a_4_4 AS a_3_9,
         a_4_1 / a_4_4 AS a_4_1,
         a_4_2 / a_4_4 AS a_4_2,
         a_4_3 / a_4_4 AS a_4_3,
         a_4_4 / a_4_4 AS a_4_4,
         a_4_5 / a_4_4 AS a_4_5,
         a_4_6 / a_4_4 AS a_4_6,
         a_4_7 / a_4_4 AS a_4_7,
         a_4_8 / a_4_4 AS a_4_8,
         a_4_9 / a_4_4 AS a_4_9,
         a_5_1 - a_5_4 * a_4_1 / a_4_4 AS a_5_1,
         a_5_2 - a_5_4 * a_4_2 / a_4_4 AS a_5_2,
         a_5_3 - a_5_4 * a_4_3 / a_4_4 AS a_5_3,
         a_5_4 - a_5_4 * a_4_4 / a_4_4 AS a_5_4,
         a_5_5 - a_5_4 * a_4_5 / a_4_4 AS a_5_5,
         a_5_6 - a_5_4 * a_4_6 / a_4_4 AS a_5_6,
         a_5_7 - a_5_4 * a_4_7 / a_4_4 AS a_5_7,
         a_5_8 - a_5_4 * a_4_8 / a_4_4 AS a_5_8,
         a_5_9 - a_5_4 * a_4_9 / a_4_4 AS a_5_9,
         a_6_1 - a_6_4 * a_4_1 / a_4_4 AS a_6_1,
         a_6_2 - a_6_4 * a_4_2 / a_4_4 AS a_6_2,
         a_6_3 - a_6_4 * a_4_3 / a_4_4 AS a_6_3,
         a_6_4 - a_6_4 * a_4_4 / a_4_4 AS a_6_4,
         a_6_5 - a_6_4 * a_4_5 / a_4_4 AS a_6_5,
         a_6_6 - a_6_4 * a_4_6 / a_4_4 AS a_6_6,
         a_6_7 - a_6_4 * a_4_7 / a_4_4 AS a_6_7,
         a_6_8 - a_6_4 * a_4_8 / a_4_4 AS a_6_8,
         a_6_9 - a_6_4 * a_4_9 / a_4_4 AS a_6_9,
         a_7_1 - a_7_4 * a_4_1 / a_4_4 AS a_7_1,
         a_7_2 - a_7_4 * a_4_2 / a_4_4 AS a_7_2,
         a_7_3 - a_7_4 * a_4_3 / a_4_4 AS a_7_3,
         a_7_4 - a_7_4 * a_4_4 / a_4_4 AS a_7_4,
         a_7_5 - a_7_4 * a_4_5 / a_4_4 AS a_7_5,
         a_7_6 - a_7_4 * a_4_6 / a_4_4 AS a_7_6,
         a_7_7 - a_7_4 * a_4_7 / a_4_4 AS a_7_7,
         a_7_8 - a_7_4 * a_4_8 / a_4_4 AS a_7_8,
         a_7_9 - a_7_4 * a_4_9 / a_4_4 AS a_7_9,
         a_8_1 - a_8_4 * a_4_1 / a_4_4 AS a_8_1,
         a_8_2 - a_8_4 * a_4_2 / a_4_4 AS a_8_2,
         a_8_3 - a_8_4 * a_4_3 / a_4_4 AS a_8_3,
         a_8_4 - a_8_4 * a_4_4 / a_4_4 AS a_8_4,
         a_8_5 - a_8_4 * a_4_5 / a_4_4 AS a_8_5,
         a_8_6 - a_8_4 * a_4_6 / a_4_4 AS a_8_6,
         a_8_7 - a_8_4 * a_4_7 / a_4_4 AS a_8_7,
         a_8_8 - a_8_4 * a_4_8 / a_4_4 AS a_8_8,
         a_8_9 - a_8_4 * a_4_9 / a_4_4 AS a_8_9
  FROM step_3
)
, step_5 AS (
  SELECT a_1_1 - a_1_5 * a_5_1 / a_5_5 AS a_1_1,
         a_1_2 - a_1_5 * a_5_2 / a_5_5 AS a_1_2,
         a_1_3 - a_1_5 * a_5_3 / a_5_5 AS a_1_3,
         a_1_4 - a_1_5 * a_5_4 / a_5_5 AS a_1_4,
         a_1_5 - a_1_5 * a_5_5 / a_5_5 AS a_1_5,
         a_1_6 - a_1_5 * a_5_6 / a_5_5 AS a_1_6,
         a_1_7 - a_1_5 * a_5_7 / a_5_5 AS a_1_7,
         a_1_8 - a_1_5 * a_5_8 / a_5_5 AS a_1_8,
         a_1_9 - a_1_5 * a_5_9 / a_5_5 AS a_1_9,
         a_2_1 - a_2_5 * a_5_1 / a_5_5 AS a_2_1,
         a_2_2 - a_2_5 * a_5_2 / a_5_5 AS a_2_2,
         a_2_3 - a_2_5 * a_5_3 / a_5_5 AS a_2_3,
         a_2_4 - a_2_5 * a_5_4 / a_5_5 AS a_2_4,
         a_2_5 - a_2_5 * a_5_5 / a_5_5 AS a_2_5,
         a_2_6 - a_2_5 * a_5_6 / a_5_5 AS a_2_6,
         a_2_7 - a_2_5 * a_5_7 / a_5_5 AS a_2_7,
         a_2_8 - a_2_5 * a_5_8 / a_5_5 AS a_2_8,
         a_2_9 - a_2_5 * a_5_9 / a_5_5 AS a_2_9,
         a_3_1 - a_3_5 * a_5_1 / a_5_5 AS a_3_1,
         a_3_2 - a_3_5 * a_5_2 / a_5_5 AS a_3_2,
         a_3_3 - a_3_5 * a_5_3 / a_5_5 AS a_3_3,
         a_3_4 - a_3_5 * a_5_4 / a_5_5 AS a_3_4,
         a_3_5 - a_3_5 * a_5_5 / a_5_5 AS a_3_5,
         a_3_6 - a_3_5 * a_5_6 / a_5_5 AS a_3_6,
         a_3_7 - a_3_5 * a_5_7 / a_5_5 AS a_3_7,
         a_3_8 - a_3_5 * a_5_8 / a_5_5 AS a_3_8,
         a_3_9 - a_3_5 * a_5_9 / a_5_5 AS a_3_9,
         a_4_1 - a_4_5 * a_5_1 / a_5_5 AS a_4_1,
         a_4_2 - a_4_5 * a_5_2 / a_5_5 AS a_4_2,
         a_4_3 - a_4_5 * a_5_3 / a_5_5 AS a_4_3,
         a_4_4 - a_4_5 * a_5_4 / a_5_5 AS a_4_4,
         a_4_5 - a_4_5 * a_5_5 / a_5_5 AS a_4_5,
         a_4_6 - a_4_5 * a_5_6 / a_5_5 AS a_4_6,
         a_4_7 - a_4_5 * a_5_7 / a_5_5 AS a_4_7,
         a_4_8 - a_4_5 * a_5_8 / a_5_5 AS a_4_8,
         a_4_9 - a_4_5 * a_5_9 / a_5_5 AS a_4_9,
         a_5_1 / a_5_5 AS a_5_1,
         a_5_2 / a_5_5 AS a_5_2,
         a_5_3 / a_5_5 AS a_5_3,
         a_5_4 / a_5_5 AS a_5_4,
         a_5_5 / a_5_5 AS a_5_5,
         a_5_6 / a_5_5 AS a_5_6,
         a_5_7 / a_5_5 AS a_5_7,
         a_5_8 / a_5_5 AS a_5_8,
         a_5_9 / a_5_5 AS a_5_9,
         a_6_1 - a_6_5 * a_5_1 / a_5_5 AS a_6_1,
         a_6_2 - a_6_5 * a_5_2 / a_5_5 AS a_6_2,
         a_6_3 - a_6_5 * a_5_3 / a_5_5 AS a_6_3,
         a_6_4 - a_6_5 * a_5_4 / a_5_5 AS a_6_4,
         a_6_5 - a_6_5 * a_5_5 / a_5_5 AS a_6_5,
         a_6_6 - a_6_5 * a_5_6 / a_5_5 AS a_6_6,
         a_6_7 - a_6_5 * a_5_7 / a_5_5 AS a_6_7,
         a_6_8 - a_6_5 * a_5_8 / a_5_5 AS a_6_8,
         a_6_9 - a_6_5 * a_5_9 / a_5_5 AS a_6_9,
         a_7_1 - a_7_5 * a_5_1 / a_5_5 AS a_7_1,
         a_7_2 - a_7_5 * a_5_2 / a_5_5 AS a_7_2,
         a_7_3 - a_7_5 * a_5_3 / a_5_5 AS a_7_3,
         a_7_4 - a_7_5 * a_5_4 / a_5_5 AS a_7_4,
         a_7_5 - a_7_5 * a_5_5 / a_5_5 AS a_7_5,
         a_7_6 - a_7_5 * a_5_6 / a_5_5 AS a_7_6,
         a_7_7 - a_7_5 * a_5_7 / a_5_5 AS a_7_7,
         a_7_8 - a_7_5 * a_5_8 / a_5_5 AS a_7_8,
         a_7_9 - a_7_5 * a_5_9 / a_5_5 AS a_7_9,
         a_8_1 - a_8_5 * a_5_1 / a_5_5 AS a_8_1,
         a_8_2 - a_8_5 * a_5_2 / a_5_5 AS a_8_2,
         a_8_3 - a_8_5 * a_5_3 / a_5_5 AS a_8_3,
         a_8_4 - a_8_5 * a_5_4 / a_5_5 AS a_8_4,
         a_8_5 - a_8_5 * a_5_5 / a_5_5 AS a_8_5,
         a_8_6 - a_8_5 * a_5_6 / a_5_5 AS a_8_6,
         a_8_7 - a_8_5 * a_5_7 / a_5_5 AS a_8_7,
         a_8_8 - a_8_5 * a_5_8 / a_5_5 AS a_8_8,
         a_8_9 - a_8_5 * a_5_9 / a_5_5 AS a_8_9
  FROM step_4
)
, step_6 AS (
  SELECT a_1_1 - a_1_6 * a_6_1 / a_6_6 AS a_1_1,
         a_1_2 - a_1_6 * a_6_2 / a_6_6 AS a_1_2,
         a_1_3 - a_1_6 * a_6_3 / a_6_6 AS a_1_3,
         a_1_4 - a_1_6 * a_6_4 / a_6_6 AS a_1_4,
         a_1_5 - a_1_6 * a_6_5 / a_6_6 AS a_1_5,
         a_1_6 - a_1_6 * a_6_6 / a_6_6 AS a_1_6,
         a_1_7 - a_1_6 * a_6_7 / a_6_6 AS a_1_7,
         a_1_8 - a_1_6 * a_6_8 / a_6_6 AS a_1_8,
         a_1_9 - a_1_6 * a_6_9 / a_6_6 AS a_1_9,
         a_2_1 - a_2_6 * a_6_1 / a_6_6 AS a_2_1,
         a_2_2 - a_2_6 * a_6_2 / a_6_6 AS a_2_2,
         a_2_3 - a_2_6 * a_6_3 / a_6_6 AS a_2_3,
         a_2_4 - a_2_6 * a_6_4 / a_6_6 AS a_2_4,
         a_2_5 - a_2_6 * a_6_5 / a_6_6 AS a_2_5,
         a_2_6 - a_2_6 * a_6_6 / a_6_6 AS a_2_6,
         a_2_7 - a_2_6 * a_6_7 / a_6_6 AS a_2_7,
         a_2_8 - a_2_6 * a_6_8 / a_6_6 AS a_2_8,
         a_2_9 - a_2_6 * a_6_9 / a_6_6 AS a_2_9,
         a_3_1 - a_3_6 * a_6_1 / a_6_6 AS a_3_1,
         a_3_2 - a_3_6 * a_6_2 / a_6_6 AS a_3_2,
         a_3_3 - a_3_6 * a_6_3 / a_6_6 AS a_3_3,
         a_3_4 - a_3_6 * a_6_4 / a_6_6 AS a_3_4,
         a_3_5 - a_3_6 * a_6_5 / a_6_6 AS a_3_5,
         a_3_6 - a_3_6 * a_6_6 / a_6_6 AS a_3_6,
         a_3_7 - a_3_6 * a_6_7 / a_6_6 AS a_3_7,
         a_3_8 - a_3_6 * a_6_8 / a_6_6 AS a_3_8,
         a_3_9 - a_3_6 * a_6_9 / a_6_6 AS a_3_9,
         a_4_1 - a_4_6 * a_6_1 / a_6_6 AS a_4_1,
         a_4_2 - a_4_6 * a_6_2 / a_6_6 AS a_4_2,
         a_4_3 - a_4_6 * a_6_3 / a_6_6 AS a_4_3,
         a_4_4 - a_4_6 * a_6_4 / a_6_6 AS a_4_4,
         a_4_5 - a_4_6 * a_6_5 / a_6_6 AS a_4_5,
         a_4_6 - a_4_6 * a_6_6 / a_6_6 AS a_4_6,
         a_4_7 - a_4_6 * a_6_7 / a_6_6 AS a_4_7,
         a_4_8 - a_4_6 * a_6_8 / a_6_6 AS a_4_8,
         a_4_9 - a_4_6 * a_6_9 / a_6_6 AS a_4_9,
         a_5_1 - a_5_6 * a_6_1 / a_6_6 AS a_5_1,
         a_5_2 - a_5_6 * a_6_2 / a_6_6 AS a_5_2,
         a_5_3 - a_5_6 * a_6_3 / a_6_6 AS a_5_3,
         a_5_4 - a_5_6 * a_6_4 / a_6_6 AS a_5_4,
         a_5_5 - a_5_6 * a_6_5 / a_6_6 AS a_5_5,
         a_5_6 - a_5_6 * a_6_6 / a_6_6 AS a_5_6,
         a_5_7 - a_5_6 * a_6_7 / a_6_6 AS a_5_7,
         a_5_8 - a_5_6 * a_6_8 / a_6_6 AS a_5_8,
         a_5_9 - a_5_6 * a_6_9 / a_6_6 AS a_5_9,
         a_6_1 / a_6_6 AS a_6_1,
         a_6_2 / a_6_6 AS a_6_2,
         a_6_3 / a_6_6 AS a_6_3,
         a_6_4 / a_6_6 AS a_6_4,
         a_6_5 / a_6_6 AS a_6_5,
         a_6_6 / a_6_6 AS a_6_6,
         a_6_7 / a_6_6 AS a_6_7,
         a_6_8 / a_6_6 AS a_6_8,
         a_6_9 / a_6_6 AS a_6_9,
         a_7_1 - a_7_6 * a_6_1 / a_6_6 AS a_7_1,
         a_7_2 - a_7_6 * a_6_2 / a_6_6 AS a_7_2,
         a_7_3 - a_7_6 * a_6_3 / a_6_6 AS a_7_3,
         a_7_4 - a_7_6 * a_6_4 / a_6_6 AS a_7_4,
         a_7_5 - a_7_6 * a_6_5 / a_6_6 AS a_7_5,
         a_7_6 - a_7_6 * a_6_6 / a_6_6 AS a_7_6,
         a_7_7 - a_7_6 * a_6_7 / a_6_6 AS a_7_7,
         a_7_8 - a_7_6 * a_6_8 / a_6_6 AS a_7_8,
         a_7_9 - a_7_6 * a_6_9 / a_6_6 AS a_7_9,
         a_8_1 - a_8_6 * a_6_1 / a_6_6 AS a_8_1,
         a_8_2 - a_8_6 * a_6_2 / a_6_6 AS a_8_2,
         a_8_3 - a_8_6 * a_6_3 / a_6_6 AS a_8_3,
         a_8_4 - a_8_6 * a_6_4 / a_6_6 AS a_8_4,
         a_8_5 - a_8_6 * a_6_5 / a_6_6 AS a_8_5,
         a_8_6 - a_8_6 * a_6_6 / a_6_6 AS a_8_6,
         a_8_7 - a_8_6 * a_6_7 / a_6_6 AS a_8_7,
         a_8_8 - a_8_6 * a_6_8 / a_6_6 AS a_8_8,
         a_8_9 - a_8_6 * a_6_9 / a_6_6 AS a_8_9
  FROM step_5
)
, step_7 AS (
  SELECT a_1_1 - a_1_7 * a_7_1 / a_7_7 AS a_1_1,
         a_1_2 - a_1_7 * a_7_2 / a_7_7 AS a_1_2,
         a_1_3 - a_1_7 * a_7_3 / a_7_7 AS a_1_3,
         a_1_4 - a_1_7 * a_7_4 / a_7_7 AS a_1_4,
         a_1_5 - a_1_7 * a_7_5 / a_7_7 AS a_1_5,
         a_1_6 - a_1_7 * a_7_6 / a_7_7 AS a_1_6,
         a_1_7 - a_1_7 * a_7_7 / a_7_7 AS a_1_7,
         a_1_8 - a_1_7 * a_7_8 / a_7_7 AS a_1_8,
         a_1_9 - a_1_7 * a_7_9 / a_7_7 AS a_1_9,
         a_2_1 - a_2_7 * a_7_1 / a_7_7 AS a_2_1,
         a_2_2 - a_2_7 * a_7_2 / a_7_7 AS a_2_2,
         a_2_3 - a_2_7 * a_7_3 / a_7_7 AS a_2_3,
         a_2_4 - a_2_7 * a_7_4 / a_7_7 AS a_2_4,
         a_2_5 - a_2_7 * a_7_5 / a_7_7 AS a_2_5,
         a_2_6 - a_2_7 * a_7_6 / a_7_7 AS a_2_6,
         a_2_7 - a_2_7 * a_7_7 / a_7_7 AS a_2_7,
         a_2_8 - a_2_7 * a_7_8 / a_7_7 AS a_2_8,
         a_2_9 - a_2_7 * a_7_9 / a_7_7 AS a_2_9,
         a_3_1 - a_3_7 * a_7_1 / a_7_7 AS a_3_1,
         a_3_2 - a_3_7 * a_7_2 / a_7_7 AS a_3_2,
         a_3_3 - a_3_7 * a_7_3 / a_7_7 AS a_3_3,
         a_3_4 - a_3_7 * a_7_4 / a_7_7 AS a_3_4,
         a_3_5 - a_3_7 * a_7_5 / a_7_7 AS a_3_5,
         a_3_6 - a_3_7 * a_7_6 / a_7_7 AS a_3_6,
         a_3_7 - a_3_7 * a_7_7 / a_7_7 AS a_3_7,
         a_3_8 - a_3_7 * a_7_8 / a_7_7 AS a_3_8,
         a_3_9 - a_3_7 * a_7_9 / a_7_7 AS a_3_9,
         a_4_1 - a_4_7 * a_7_1 / a_7_7 AS a_4_1,
         a_4_2 - a_4_7 * a_7_2 / a_7_7 AS a_4_2,
         a_4_3 - a_4_7 * a_7_3 / a_7_7 AS a_4_3,
         a_4_4 - a_4_7 * a_7_4 / a_7_7 AS a_4_4,
         a_4_5 - a_4_7 * a_7_5 / a_7_7 AS a_4_5,
         a_4_6 - a_4_7 * a_7_6 / a_7_7 AS a_4_6,
         a_4_7 - a_4_7 * a_7_7 / a_7_7 AS a_4_7,
         a_4_8 - a_4_7 * a_7_8 / a_7_7 AS a_4_8,
         a_4_9 - a_4_7 * a_7_9 / a_7_7 AS a_4_9,
         a_5_1 - a_5_7 * a_7_1 / a_7_7 AS a_5_1,
         a_5_2 - a_5_7 * a_7_2 / a_7_7 AS a_5_2,
         a_5_3 - a_5_7 * a_7_3 / a_7_7 AS a_5_3,
         a_5_4 - a_5_7 * a_7_4 / a_7_7 AS a_5_4,
         a_5_5 - a_5_7 * a_7_5 / a_7_7 AS a_5_5,
         a_5_6 - a_5_7 * a_7_6 / a_7_7 AS a_5_6,
         a_5_7 - a_5_7 * a_7_7 / a_7_7 AS a_5_7,
         a_5_8 - a_5_7 * a_7_8 / a_7_7 AS a_5_8,
         a_5_9 - a_5_7 * a_7_9 / a_7_7 AS a_5_9,
         a_6_1 - a_6_7 * a_7_1 / a_7_7 AS a_6_1,
         a_6_2 - a_6_7 * a_7_2 / a_7_7 AS a_6_2,
         a_6_3 - a_6_7 * a_7_3 / a_7_7 AS a_6_3,
         a_6_4 - a_6_7 * a_7_4 / a_7_7 AS a_6_4,
         a_6_5 - a_6_7 * a_7_5 / a_7_7 AS a_6_5,
         a_6_6 - a_6_7 * a_7_6 / a_7_7 AS a_6_6,
         a_6_7 - a_6_7 * a_7_7 / a_7_7 AS a_6_7,
         a_6_8 - a_6_7 * a_7_8 / a_7_7 AS a_6_8,
         a_6_9 - a_6_7 * a_7_9 / a_7_7 AS a_6_9,
         a_7_1 / a_7_7 AS a_7_1,
         a_7_2 / a_7_7 AS a_7_2,
         a_7_3 / a_7_7 AS a_7_3,
         a_7_4 / a_7_7 AS a_7_4,
         a_7_5 / a_7_7 AS a_7_5,
         a_7_6 / a_7_7 AS a_7_6,
         a_7_7 / a_7_7 AS a_7_7,
         a_7_8 / a_7_7 AS a_7_8,
         a_7_9 / a_7_7 AS a_7_9,
         a_8_1 - a_8_7 * a_7_1 / a_7_7 AS a_8_1,
         a_8_2 - a_8_7 * a_7_2 / a_7_7 AS a_8_2,
         a_8_3 - a_8_7 * a_7_3 / a_7_7 AS a_8_3,
         a_8_4 - a_8_7 * a_7_4 / a_7_7 AS a_8_4,
         a_8_5 - a_8_7 * a_7_5 / a_7_7 AS a_8_5,
         a_8_6 - a_8_7 * a_7_6 / a_7_7 AS a_8_6,
         a_8_7 - a_8_7 * a_7_7 / a_7_7 AS a_8_7,
         a_8_8 - a_8_7 * a_7_8 / a_7_7 AS a_8_8,
         a_8_9 - a_8_7 * a_7_9 / a_7_7 AS a_8_9
  FROM step_6
)
, step_8 AS (
  SELECT a_1_1 - a_1_8 * a_8_1 / a_8_8 AS a_1_1,
         a_1_2 - a_1_8 * a_8_2 / a_8_8 AS a_1_2,
         a_1_3 - a_1_8 * a_8_3 / a_8_8 AS a_1_3,
         a_1_4 - a_1_8 * a_8_4 / a_8_8 AS a_1_4,
         a_1_5 - a_1_8 * a_8_5 / a_8_8 AS a_1_5,
         a_1_6 - a_1_8 * a_8_6 / a_8_8 AS a_1_6,
         a_1_7 - a_1_8 * a_8_7 / a_8_8 AS a_1_7,
         a_1_8 - a_1_8 * a_8_8 / a_8_8 AS a_1_8,
         a_1_9 - a_1_8 * a_8_9 / a_8_8 AS a_1_9,
         a_2_1 - a_2_8 * a_8_1 / a_8_8 AS a_2_1,
         a_2_2 - a_2_8 * a_8_2 / a_8_8 AS a_2_2,
         a_2_3 - a_2_8 * a_8_3 / a_8_8 AS a_2_3,
         a_2_4 - a_2_8 * a_8_4 / a_8_8 AS a_2_4,
         a_2_5 - a_2_8 * a_8_5 / a_8_8 AS a_2_5,
         a_2_6 - a_2_8 * a_8_6 / a_8_8 AS a_2_6,
         a_2_7 - a_2_8 * a_8_7 / a_8_8 AS a_2_7,
         a_2_8 - a_2_8 * a_8_8 / a_8_8 AS a_2_8,
         a_2_9 - a_2_8 * a_8_9 / a_8_8 AS a_2_9,
         a_3_1 - a_3_8 * a_8_1 / a_8_8 AS a_3_1,
         a_3_2 - a_3_8 * a_8_2 / a_8_8 AS a_3_2,
         a_3_3 - a_3_8 * a_8_3 / a_8_8 AS a_3_3,
         a_3_4 - a_3_8 * a_8_4 / a_8_8 AS a_3_4,
         a_3_5 - a_3_8 * a_8_5 / a_8_8 AS a_3_5,
         a_3_6 - a_3_8 * a_8_6 / a_8_8 AS a_3_6,
         a_3_7 - a_3_8 * a_8_7 / a_8_8 AS a_3_7,
         a_3_8 - a_3_8 * a_8_8 / a_8_8 AS a_3_8,
         a_3_9 - a_3_8 * a_8_9 / a_8_8 AS a_3_9,
         a_4_1 - a_4_8 * a_8_1 / a_8_8 AS a_4_1,
         a_4_2 - a_4_8 * a_8_2 / a_8_8 AS a_4_2,
         a_4_3 - a_4_8 * a_8_3 / a_8_8 AS a_4_3,
         a_4_4 - a_4_8 * a_8_4 / a_8_8 AS a_4_4,
         a_4_5 - a_4_8 * a_8_5 / a_8_8 AS a_4_5,
         a_4_6 - a_4_8 * a_8_6 / a_8_8 AS a_4_6,
         a_4_7 - a_4_8 * a_8_7 / a_8_8 AS a_4_7,
         a_4_8 - a_4_8 * a_8_8 / a_8_8 AS a_4_8,
         a_4_9 - a_4_8 * a_8_9 / a_8_8 AS a_4_9,
         a_5_1 - a_5_8 * a_8_1 / a_8_8 AS a_5_1,
         a_5_2 - a_5_8 * a_8_2 / a_8_8 AS a_5_2,
         a_5_3 - a_5_8 * a_8_3 / a_8_8 AS a_5_3,
         a_5_4 - a_5_8 * a_8_4 / a_8_8 AS a_5_4,
         a_5_5 - a_5_8 * a_8_5 / a_8_8 AS a_5_5,
         a_5_6 - a_5_8 * a_8_6 / a_8_8 AS a_5_6,
         a_5_7 - a_5_8 * a_8_7 / a_8_8 AS a_5_7,
         a_5_8 - a_5_8 * a_8_8 / a_8_8 AS a_5_8,
         a_5_9 - a_5_8 * a_8_9 / a_8_8 AS a_5_9,
         a_6_1 - a_6_8 * a_8_1 / a_8_8 AS a_6_1,
         a_6_2 - a_6_8 * a_8_2 / a_8_8 AS a_6_2,
         a_6_3 - a_6_8 * a_8_3 / a_8_8 AS a_6_3,
         a_6_4 - a_6_8 * a_8_4 / a_8_8 AS a_6_4,
         a_6_5 - a_6_8 * a_8_5 / a_8_8 AS a_6_5,
         a_6_6 - a_6_8 * a_8_6 / a_8_8 AS a_6_6,
         a_6_7 - a_6_8 * a_8_7 / a_8_8 AS a_6_7,
         a_6_8 - a_6_8 * a_8_8 / a_8_8 AS a_6_8,
         a_6_9 - a_6_8 * a_8_9 / a_8_8 AS a_6_9,
         a_7_1 - a_7_8 * a_8_1 / a_8_8 AS a_7_1,
         a_7_2 - a_7_8 * a_8_2 / a_8_8 AS a_7_2,
         a_7_3 - a_7_8 * a_8_3 / a_8_8 AS a_7_3,
         a_7_4 - a_7_8 * a_8_4 / a_8_8 AS a_7_4,
         a_7_5 - a_7_8 * a_8_5 / a_8_8 AS a_7_5,
         a_7_6 - a_7_8 * a_8_6 / a_8_8 AS a_7_6,
         a_7_7 - a_7_8 * a_8_7 / a_8_8 AS a_7_7,
         a_7_8 - a_7_8 * a_8_8 / a_8_8 AS a_7_8,
         a_7_9 - a_7_8 * a_8_9 / a_8_8 AS a_7_9,
         a_8_1 / a_8_8 AS a_8_1,
         a_8_2 / a_8_8 AS a_8_2,
         a_8_3 / a_8_8 AS a_8_3,
         a_8_4 / a_8_8 AS a_8_4,
         a_8_5 / a_8_8 AS a_8_5,
         a_8_6 / a_8_8 AS a_8_6,
         a_8_7 / a_8_8 AS a_8_7,
         a_8_8 / a_8_8 AS a_8_8,
         a_8_9 / a_8_8 AS a_8_9
  FROM step_7
)
, linear_fit AS (
  SELECT n_rows, a_1_9 AS b_1, a_2_9 AS b_2, a_3_9 AS b_3, a_4_9 AS b_4, a_5_9 AS b_5, a_6_9 AS b_6, a_7_9 AS b_7, a_8_9 AS b_8,
         m_y - (a_1_9 * m_1 + a_2_9 * m_2 + a_3_9 * m_3 + a_4_9 * m_4 + a_5_9 * m_5 + a_6_9 * m_6 + a_7_9 * m_7 + a_8_9 * m_8) AS b_0
  FROM step_8 CROSS JOIN model_means
), linear_scored AS (
  SELECT trip_id, fare_amount,
         b_0 + b_1 * trip_distance + b_2 * passenger_count + b_3 * pickup_hour + b_4 * pickup_day_of_week + b_5 * trip_duration_minutes + b_6 * is_weekend + b_7 * is_rush_hour + b_8 * trip_speed_mph AS prediction
  FROM model_rows CROSS JOIN linear_fit
)
