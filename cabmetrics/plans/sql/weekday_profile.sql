SELECT pickup_day_of_week, CAST(count(*) AS BIGINT) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance,
       CASE pickup_day_of_week WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
            WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday'
            WHEN 7 THEN 'Saturday' END AS day_name
FROM curated GROUP BY pickup_day_of_week ORDER BY pickup_day_of_week
