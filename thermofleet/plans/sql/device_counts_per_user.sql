-- device_counts per user over the devices each owns.
SELECT u.id AS user_id, count(d.id) AS total_devices, sum(CASE WHEN d.is_active THEN 1 WHEN d.id IS NOT NULL THEN 0 END) AS active_devices,
       sum(CASE WHEN d.last_seen > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 10 MINUTE THEN 1 WHEN d.id IS NOT NULL THEN 0 END) AS online_devices
FROM users u LEFT JOIN devices d ON d.user_id = u.id
GROUP BY u.id
