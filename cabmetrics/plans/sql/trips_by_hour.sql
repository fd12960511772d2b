SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trip_count
FROM curated GROUP BY pickup_hour ORDER BY pickup_hour
