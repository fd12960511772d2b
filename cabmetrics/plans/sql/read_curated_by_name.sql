SELECT trip_id, pickup_ts, fare_amount, pickup_day_of_week FROM curated
