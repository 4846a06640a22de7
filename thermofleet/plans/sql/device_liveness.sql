-- Connection status of every device from last_seen at 2026-04-01 00:00 UTC.
SELECT id AS device_id, last_seen, CASE WHEN last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 10 MINUTE THEN 'online' WHEN last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 24 HOUR THEN 'offline_recent' ELSE 'offline' END AS connection_status FROM devices
