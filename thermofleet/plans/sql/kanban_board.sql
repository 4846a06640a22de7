-- Board column per owned device: disconnected unless online, then alert if any open alert, else normal.
WITH s AS (
  SELECT d.id AS device_id, d.device_name, CASE WHEN d.last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 10 MINUTE THEN 'online' WHEN d.last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 24 HOUR THEN 'offline_recent' ELSE 'offline' END AS connection_status,
         (SELECT count(*) FROM alert_history h WHERE h.device_id = d.id AND h.status = 'active') AS active_alerts
  FROM devices d JOIN users u ON u.id = d.user_id
)
SELECT device_id, device_name, connection_status, active_alerts,
       CASE WHEN connection_status <> 'online' THEN 'disconnected' WHEN active_alerts > 0 THEN 'alert' ELSE 'normal' END AS board_column
FROM s
