SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(23 AS INTEGER) AS column_count,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM curated
