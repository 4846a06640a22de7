-- Status board: liveness, owner, last measures and open alerts per owned device.
WITH last AS (
  SELECT device_id, temperature, humidity FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY recorded_at DESC, id DESC) = 1
), open AS (
  SELECT device_id, count(*) AS n FROM alert_history WHERE status = 'active' GROUP BY device_id
)
SELECT d.id AS device_id, d.device_name, d.device_type, d.location, d.is_active,
       CASE WHEN d.last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 10 MINUTE THEN 'online' WHEN d.last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 24 HOUR THEN 'offline_recent' ELSE 'offline' END AS connection_status, d.last_seen, u.username AS owner_username,
       l.temperature AS last_temperature, l.humidity AS last_humidity, coalesce(o.n, 0) AS active_alerts
FROM devices d JOIN users u ON u.id = d.user_id
LEFT JOIN last l ON l.device_id = d.id LEFT JOIN open o ON o.device_id = d.id
