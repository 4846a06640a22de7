-- recent_summary per user over the devices each user owns.
SELECT u.id AS user_id, count(DISTINCT r.device_id) AS devices_with_data,
       CASE WHEN count(r.temperature) > 0 THEN CAST(sum(CAST(r.temperature * 100 AS BIGINT)) AS DOUBLE) / (100 * count(r.temperature)) END AS avg_temperature,
       CASE WHEN count(r.humidity) > 0 THEN CAST(sum(CAST(r.humidity * 100 AS BIGINT)) AS DOUBLE) / (100 * count(r.humidity)) END AS avg_humidity,
       max(r.recorded_at) AS last_reading_time
FROM users u
LEFT JOIN devices d ON d.user_id = u.id
LEFT JOIN sensor_readings r ON r.device_id = d.id AND r.recorded_at > TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY u.id
