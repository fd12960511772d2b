-- Non-empty fields of every CSV drop by position, and those that do not read as
-- the type of their column; double quotes around a field are removed first.
, csv_fields AS (
  SELECT file_name, list_transform(string_split(line, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN x[2:-2] ELSE x END) AS f
  FROM trip_lines
  WHERE line_no > 1 AND line <> ''
), declared(position, column_name, kind) AS (
  VALUES (1, 'vendor_id', 'int'), (2, 'pickup_ts', 'time'), (3, 'dropoff_ts', 'time'), (4, 'passenger_count', 'int'),
         (5, 'trip_distance', 'double'), (6, 'rate_code_id', 'int'), (7, 'store_and_fwd_flag', 'text'),
         (8, 'pickup_zone_id', 'int'), (9, 'dropoff_zone_id', 'int'), (10, 'payment_type', 'int'),
         (11, 'fare_amount', 'double'), (12, 'extra', 'double'), (13, 'mta_tax', 'double'), (14, 'tip_amount', 'double'),
         (15, 'tolls_amount', 'double'), (16, 'improvement_surcharge', 'double'), (17, 'total_amount', 'double'),
         (18, 'congestion_surcharge', 'double')
), fields AS (
  SELECT l.file_name, d.column_name, d.kind, c.f[d.position] AS field
  FROM (SELECT DISTINCT file_name FROM trip_lines) l
  CROSS JOIN declared d
  LEFT JOIN csv_fields c ON c.file_name = l.file_name
), judged AS (
  SELECT *, CASE kind
           WHEN 'text' THEN true
           WHEN 'int' THEN regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INTEGER) IS NOT NULL
           WHEN 'time' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            AND TRY_STRPTIME(field, '%Y-%m-%d %H:%M:%S') IS NOT NULL
           ELSE field = 'NaN' OR regexp_full_match(field, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         END AS parsed
  FROM fields
)
SELECT file_name, column_name,
       CAST(count(*) FILTER (WHERE field <> '') AS BIGINT) AS filled_fields,
       CAST(count(*) FILTER (WHERE field <> '' AND NOT parsed) AS BIGINT) AS failed_fields,
       count(*) FILTER (WHERE field <> '' AND NOT parsed) / nullif(count(*) FILTER (WHERE field <> ''), 0) AS failed_share
FROM judged GROUP BY file_name, column_name
