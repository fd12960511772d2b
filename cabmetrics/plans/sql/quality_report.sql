, counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE pickup_ts IS NULL OR dropoff_ts IS NULL) AS c1,
         count(*) FILTER (WHERE dropoff_ts <= pickup_ts OR gap_seconds > 86400) AS c2,
         count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 10) AS c3,
         count(*) FILTER (WHERE trip_distance <= 0) AS c4,
         count(*) FILTER (WHERE fare_amount < 0 OR fare_amount > 1000) AS c5
  FROM timed
)
SELECT 'Null pickup/dropoff times' AS check_name, CAST(c1 AS BIGINT) AS issue_count, CAST(n AS BIGINT) AS total_rows, c1 = 0 AS passed FROM counts
UNION ALL SELECT 'Invalid trip duration', CAST(c2 AS BIGINT), CAST(n AS BIGINT), c2 < n * 0.01e0 FROM counts
UNION ALL SELECT 'Invalid passenger count', CAST(c3 AS BIGINT), CAST(n AS BIGINT), c3 < n * 0.05e0 FROM counts
UNION ALL SELECT 'Negative trip distance', CAST(c4 AS BIGINT), CAST(n AS BIGINT), c4 < n * 0.01e0 FROM counts
UNION ALL SELECT 'Invalid fare amount', CAST(c5 AS BIGINT), CAST(n AS BIGINT), c5 < n * 0.01e0 FROM counts
