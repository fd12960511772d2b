-- with: linear_fit
SELECT 'trip_distance' AS term, b_1 AS coefficient FROM linear_fit
UNION ALL SELECT 'passenger_count', b_2 FROM linear_fit
UNION ALL SELECT 'pickup_hour', b_3 FROM linear_fit
UNION ALL SELECT 'pickup_day_of_week', b_4 FROM linear_fit
UNION ALL SELECT 'trip_duration_minutes', b_5 FROM linear_fit
UNION ALL SELECT 'is_weekend', b_6 FROM linear_fit
UNION ALL SELECT 'is_rush_hour', b_7 FROM linear_fit
UNION ALL SELECT 'trip_speed_mph', b_8 FROM linear_fit
UNION ALL SELECT 'intercept', b_0 FROM linear_fit
