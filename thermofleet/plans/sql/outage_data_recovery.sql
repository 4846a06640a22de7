-- Closed outages cut into one-minute slots; a slot is recovered by buffered data that arrived after the outage.
WITH a AS (
  SELECT DISTINCT device_id, received_at AS t FROM sensor_readings WHERE received_at IS NOT NULL
), n AS (
  SELECT device_id, t + INTERVAL 300 SECOND AS lo, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS hi FROM a
), o AS (
  SELECT *, ceil((epoch_us(hi) - epoch_us(lo)) / 60e6)::BIGINT AS slots FROM n WHERE hi > lo
), f AS (
  SELECT o.device_id, o.lo, count(DISTINCT floor((epoch_us(r.recorded_at) - epoch_us(o.lo)) / 60e6)) AS recovered
  FROM o JOIN sensor_readings r ON r.device_id = o.device_id AND r.recorded_at >= o.lo AND r.recorded_at < o.hi
  WHERE r.is_synced_late AND r.received_at >= o.hi GROUP BY o.device_id, o.lo
)
SELECT o.device_id, o.lo AS offline_from, o.hi AS offline_until, o.slots, coalesce(f.recovered, 0) AS recovered,
       o.slots - coalesce(f.recovered, 0) AS lost
FROM o LEFT JOIN f ON f.device_id = o.device_id AND f.lo = o.lo
