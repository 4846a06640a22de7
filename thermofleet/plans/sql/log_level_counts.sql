-- Parsed lines with a readable time, per local day (Asia/Ho_Chi_Minh) and upper-cased level.
WITH l AS (
  SELECT regexp_replace(line, '\r$', '') AS s FROM log_lines
  WHERE regexp_matches(file_name, '(^|/)app_[^/]*\.log$')
), p AS (
  SELECT regexp_extract(s, '^\[([^\]]*)\] \[([^\]]*)\] (.*)$', 1) AS t, regexp_extract(s, '^\[([^\]]*)\] \[([^\]]*)\] (.*)$', 2) AS level
  FROM l WHERE regexp_matches(s, '^\[([^\]]*)\] \[([^\]]*)\] (.*)$')
)
SELECT CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, upper(level) AS level, count(*) AS lines
FROM p WHERE try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
