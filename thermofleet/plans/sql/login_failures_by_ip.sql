-- Per address and UTC day: attempts, failures and distinct trimmed lower-cased names.
SELECT ip, CAST(attempted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE NOT password_ok) AS failures,
       count(DISTINCT lower(regexp_replace(login, '^\s+|\s+$', '', 'g'))) AS names
FROM login_attempts GROUP BY 1, 2
