, vals AS (
  SELECT 'fare_amount' AS column_name, fare_amount AS v FROM curated
  UNION ALL SELECT 'trip_distance', trip_distance FROM curated
  UNION ALL SELECT 'trip_duration_minutes', trip_duration_minutes FROM curated
), usable AS (
  SELECT * FROM vals WHERE v IS NOT NULL AND NOT (CAST(v AS VARCHAR) ILIKE '%nan')
), stats AS (
  SELECT column_name,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
  FROM usable GROUP BY column_name
), est AS (
  SELECT u.column_name, u.v, s.lo, s.hi, (s.hi - s.lo) / 50e0 AS w,
         greatest(0, least(49, CAST(floor((u.v - s.lo) / (s.hi - s.lo) * 50e0) AS INTEGER))) AS i
  FROM usable u JOIN stats s USING (column_name)
), fixed AS (
  SELECT column_name, lo, w,
         CASE WHEN v < lo + i * w THEN i - 1 ELSE i END AS i0, v
  FROM est
), binned AS (
  SELECT column_name,
         CASE WHEN i0 < 49 AND v >= lo + (i0 + 1) * w THEN i0 + 1 ELSE i0 END AS bin
  FROM fixed
), counts AS (
  SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL
)
SELECT s.column_name, CAST(b.bin AS INTEGER) AS bin,
       s.lo + b.bin * ((s.hi - s.lo) / 50e0) AS bin_lo,
       s.lo + (b.bin + 1) * ((s.hi - s.lo) / 50e0) AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM stats s CROSS JOIN (SELECT range AS bin FROM range(50)) b
LEFT JOIN counts c ON c.column_name = s.column_name AND c.bin = b.bin
ORDER BY 1, 2
