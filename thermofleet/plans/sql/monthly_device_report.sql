-- Three local months (UTC+7) for every device: climate of plausible readings, alerts, seconds offline.
WITH months AS (
  SELECT m::DATE AS month, timezone('UTC', m::TIMESTAMP - INTERVAL 7 HOUR) AS lo, timezone('UTC', m::TIMESTAMP + INTERVAL 1 MONTH - INTERVAL 7 HOUR) AS hi
  FROM (VALUES (DATE '2026-01-01'), (DATE '2026-02-01'), (DATE '2026-03-01')) v(m)
), r AS (
  SELECT s.*, NOT (temperature BETWEEN -40 AND 80 AND humidity BETWEEN 0 AND 100) AS bad, m.month
  FROM sensor_readings s JOIN months m ON s.recorded_at >= m.lo AND s.recorded_at < m.hi
), c AS (
  SELECT device_id, month, count(*) FILTER (WHERE NOT bad) AS readings, count(*) FILTER (WHERE bad) AS sensor_errors,
         sum((temperature * 100)::BIGINT) FILTER (WHERE NOT bad)::DOUBLE / (100 * count(*) FILTER (WHERE NOT bad)) AS avg_temperature,
         min(temperature) FILTER (WHERE NOT bad) AS min_temperature, max(temperature) FILTER (WHERE NOT bad) AS max_temperature,
         sum((humidity * 100)::BIGINT) FILTER (WHERE NOT bad)::DOUBLE / (100 * count(*) FILTER (WHERE NOT bad)) AS avg_humidity,
         min(humidity) FILTER (WHERE NOT bad) AS min_humidity, max(humidity) FILTER (WHERE NOT bad) AS max_humidity
  FROM r GROUP BY device_id, month
), h AS (
  SELECT device_id, month, count(*) AS alerts_fired
  FROM alert_history x JOIN months m ON x.triggered_at >= m.lo AND x.triggered_at < m.hi GROUP BY device_id, month
), a AS (
  SELECT DISTINCT device_id, received_at AS t FROM sensor_readings WHERE received_at IS NOT NULL
), n AS (
  SELECT device_id, t + INTERVAL 300 SECOND AS lo, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS hi FROM a
), o AS (
  SELECT n.device_id, m.month, sum(greatest(0, epoch(least(coalesce(n.hi, m.hi), m.hi)) - epoch(greatest(n.lo, m.lo))))::BIGINT AS offline_s
  FROM n CROSS JOIN months m GROUP BY n.device_id, m.month
)
SELECT d.id AS device_id, m.month, d.device_name, d.location, coalesce(c.readings, 0) AS readings,
       coalesce(c.sensor_errors, 0) AS sensor_errors, c.avg_temperature, c.min_temperature, c.max_temperature,
       c.avg_humidity, c.min_humidity, c.max_humidity, coalesce(h.alerts_fired, 0) AS alerts_fired, o.offline_s
FROM devices d CROSS JOIN months m
LEFT JOIN c ON c.device_id = d.id AND c.month = m.month
LEFT JOIN h ON h.device_id = d.id AND h.month = m.month
LEFT JOIN o ON o.device_id = d.id AND o.month = m.month
