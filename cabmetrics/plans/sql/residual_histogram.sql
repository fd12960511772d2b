-- with: linear_fit
, residuals AS (
  SELECT fare_amount - prediction AS v FROM linear_scored
), residual_range AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
  FROM residuals
), residual_est AS (
  SELECT r.v, s.lo, (s.hi - s.lo) / 50e0 AS w,
         greatest(0, least(49, CAST(floor((r.v - s.lo) / (s.hi - s.lo) * 50e0) AS INTEGER))) AS i
  FROM residuals r CROSS JOIN residual_range s
), residual_fixed AS (
  SELECT v, lo, w, CASE WHEN v < lo + i * w THEN i - 1 ELSE i END AS i0 FROM residual_est
), residual_counts AS (
  SELECT CASE WHEN i0 < 49 AND v >= lo + (i0 + 1) * w THEN i0 + 1 ELSE i0 END AS bin, count(*) AS n
  FROM residual_fixed GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin,
       s.lo + b.bin * ((s.hi - s.lo) / 50e0) AS bin_lo,
       s.lo + (b.bin + 1) * ((s.hi - s.lo) / 50e0) AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM residual_range s CROSS JOIN (SELECT range AS bin FROM range(50)) b
LEFT JOIN residual_counts c ON c.bin = b.bin
ORDER BY 1
