-- Fleet statistics as each active user sees them: admins every device, viewers their own.
WITH visible AS (
  SELECT u.id AS user_id, d.id AS device_id
  FROM users u JOIN devices d ON u.role = 'admin' OR d.user_id = u.id
  WHERE u.is_active
), per_user AS (
  SELECT v.user_id, count(DISTINCT v.device_id) AS total_devices, count(r.device_id) AS total_readings,
         sum(CAST(r.temperature * 100 AS BIGINT)) AS tc, count(r.temperature) AS tn,
         sum(CAST(r.humidity * 100 AS BIGINT)) AS hc, count(r.humidity) AS hn
  FROM visible v
  LEFT JOIN sensor_readings r ON r.device_id = v.device_id AND r.recorded_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
  GROUP BY v.user_id
)
SELECT u.id AS user_id, coalesce(p.total_devices, 0) AS total_devices, coalesce(p.total_readings, 0) AS total_readings,
       CASE WHEN p.tn > 0 THEN CAST(p.tc AS DOUBLE) / (100 * p.tn) END AS avg_temperature,
       CASE WHEN p.hn > 0 THEN CAST(p.hc AS DOUBLE) / (100 * p.hn) END AS avg_humidity
FROM users u LEFT JOIN per_user p ON p.user_id = u.id
WHERE u.is_active
