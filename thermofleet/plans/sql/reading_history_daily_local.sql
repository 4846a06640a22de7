-- Daily per-device statistics, days breaking at midnight in Asia/Ho_Chi_Minh.
SELECT device_id,
       CAST(recorded_at AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS time_bucket,
       CAST(sum(CAST(temperature * 100 AS BIGINT)) AS DOUBLE) / (100 * count(temperature)) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       CAST(sum(CAST(humidity * 100 AS BIGINT)) AS DOUBLE) / (100 * count(humidity)) AS avg_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       count(*) AS reading_count
FROM sensor_readings
WHERE recorded_at BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2
ORDER BY 1, 2
