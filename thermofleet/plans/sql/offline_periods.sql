-- Outages: more than 300 s between consecutive distinct arrivals; an open one after the last arrival.
WITH a AS (
  SELECT DISTINCT device_id, received_at AS t FROM sensor_readings WHERE received_at IS NOT NULL
), n AS (
  SELECT device_id, t, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS nxt FROM a
)
SELECT device_id, t + INTERVAL 300 SECOND AS offline_from, nxt AS offline_until,
       CAST(epoch(nxt) - epoch(t) - 300 AS BIGINT) AS duration_s
FROM n
WHERE (nxt IS NOT NULL AND epoch(nxt) - epoch(t) > 300)
   OR (nxt IS NULL AND epoch(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch(t) > 300)
