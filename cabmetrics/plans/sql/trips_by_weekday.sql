SELECT pickup_day_of_week, CAST(count(*) AS BIGINT) AS trip_count
FROM curated GROUP BY pickup_day_of_week ORDER BY pickup_day_of_week
