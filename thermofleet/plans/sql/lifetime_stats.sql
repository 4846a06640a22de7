-- All-time per-device reading count, first and last reading and exact means.
SELECT d.id AS device_id, count(r.device_id) AS total_readings,
       min(r.recorded_at) AS first_reading, max(r.recorded_at) AS last_reading,
       CASE WHEN count(r.temperature) > 0 THEN CAST(sum(CAST(r.temperature * 100 AS BIGINT)) AS DOUBLE) / (100 * count(r.temperature)) END AS avg_temperature,
       CASE WHEN count(r.humidity) > 0 THEN CAST(sum(CAST(r.humidity * 100 AS BIGINT)) AS DOUBLE) / (100 * count(r.humidity)) END AS avg_humidity
FROM devices d LEFT JOIN sensor_readings r ON r.device_id = d.id
GROUP BY d.id
