-- Per device with arrivals and per UTC day of 2026-01-01 .. 2026-03-31: offline seconds and uptime share.
WITH a AS (
  SELECT DISTINCT device_id, epoch(received_at) AS t FROM sensor_readings WHERE received_at IS NOT NULL
), n AS (
  SELECT device_id, t, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS nxt FROM a
), o AS (
  SELECT device_id, t + 300 AS f, coalesce(nxt, epoch(TIMESTAMPTZ '2026-04-01 00:00:00+00')) AS u FROM n
  WHERE (nxt IS NOT NULL AND nxt - t > 300) OR (nxt IS NULL AND epoch(TIMESTAMPTZ '2026-04-01 00:00:00+00') - t > 300)
), days AS (
  SELECT CAST(d AS DATE) AS day, epoch(CAST(d AS TIMESTAMP)) AS s
  FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY) r(d)
), grid AS (
  SELECT DISTINCT a.device_id, days.day, days.s FROM a CROSS JOIN days
), off AS (
  SELECT g.device_id, g.day, sum(greatest(least(o.u, g.s + 86400) - greatest(o.f, g.s), 0)) AS sec
  FROM grid g JOIN o ON o.device_id = g.device_id AND o.f < g.s + 86400 AND o.u > g.s
  GROUP BY 1, 2
)
SELECT g.device_id, g.day, CAST(coalesce(off.sec, 0) AS BIGINT) AS offline_s, 1 - coalesce(off.sec, 0) / 86400.0 AS uptime_ratio
FROM grid g LEFT JOIN off ON off.device_id = g.device_id AND off.day = g.day
