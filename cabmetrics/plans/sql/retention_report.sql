, counts AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE kept) AS k FROM enriched
)
SELECT CAST(n AS BIGINT) AS original_rows, CAST(k AS BIGINT) AS cleaned_rows,
       CAST(n - k AS BIGINT) AS removed_rows,
       CASE WHEN n > 0 THEN round(k * 100e0 / n, 2) END AS retained_pct
FROM counts
