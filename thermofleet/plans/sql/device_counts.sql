-- Totals of all, active and recently heard devices.
SELECT count(*) AS total_devices, sum(CASE WHEN is_active THEN 1 ELSE 0 END) AS active_devices,
       sum(CASE WHEN last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 10 MINUTE THEN 1 ELSE 0 END) AS online_devices
FROM devices
