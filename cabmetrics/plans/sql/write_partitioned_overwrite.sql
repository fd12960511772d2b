SELECT trip_id, pickup_ts, fare_amount, trip_duration_minutes, pickup_hour, pickup_day_of_week
FROM curated WHERE pickup_day_of_week = 1
