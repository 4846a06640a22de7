-- Per node keep the 30 newest daily files; every file with its line count.
WITH f AS (
  SELECT file_name, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS node,
         TRY_CAST(regexp_extract(file_name, 'app_([0-9]{4}-[0-9]{2}-[0-9]{2})\.log$', 1) AS DATE) AS period,
         count(*) AS lines
  FROM log_lines GROUP BY file_name
)
SELECT file_name, node, period,
       row_number() OVER (PARTITION BY node ORDER BY period DESC NULLS LAST, file_name DESC) <= 30 AS kept, lines
FROM f
