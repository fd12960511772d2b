, per_file AS (
  SELECT source_file,
         count(*) AS total_rows,
         count(*) FILTER (WHERE pickup_ts IS NULL OR dropoff_ts IS NULL) AS null_time_issues,
         count(*) FILTER (WHERE dropoff_ts <= pickup_ts OR gap_seconds > 86400) AS duration_issues,
         count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 10) AS passenger_issues,
         count(*) FILTER (WHERE trip_distance <= 0) AS distance_issues,
         count(*) FILTER (WHERE fare_amount < 0 OR fare_amount > 1000) AS fare_issues,
         count(*) FILTER (WHERE kept) AS cleaned_rows
  FROM enriched
  GROUP BY source_file
)
SELECT source_file,
       CAST(total_rows AS BIGINT) AS total_rows,
       CAST(null_time_issues AS BIGINT) AS null_time_issues,
       CAST(duration_issues AS BIGINT) AS duration_issues,
       CAST(passenger_issues AS BIGINT) AS passenger_issues,
       CAST(distance_issues AS BIGINT) AS distance_issues,
       CAST(fare_issues AS BIGINT) AS fare_issues,
       CAST(cleaned_rows AS BIGINT) AS cleaned_rows,
       CAST((CASE WHEN null_time_issues = 0 THEN 0 ELSE 1 END)
          + (CASE WHEN duration_issues < total_rows * 0.01e0 THEN 0 ELSE 1 END)
          + (CASE WHEN passenger_issues < total_rows * 0.05e0 THEN 0 ELSE 1 END)
          + (CASE WHEN distance_issues < total_rows * 0.01e0 THEN 0 ELSE 1 END)
          + (CASE WHEN fare_issues < total_rows * 0.01e0 THEN 0 ELSE 1 END) AS INTEGER) AS failed_checks
FROM per_file
