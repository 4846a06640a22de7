-- Hourly means of devices 1 to 5 side by side over 2026-03-24 .. 2026-03-31 (both included).
SELECT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time_bucket,
       CASE WHEN count(CASE WHEN device_id = 1 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 1 THEN CAST(temperature * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 1 THEN temperature END)) END AS t_1,
       CASE WHEN count(CASE WHEN device_id = 1 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 1 THEN CAST(humidity * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 1 THEN humidity END)) END AS h_1,
       CASE WHEN count(CASE WHEN device_id = 2 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 2 THEN CAST(temperature * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 2 THEN temperature END)) END AS t_2,
       CASE WHEN count(CASE WHEN device_id = 2 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 2 THEN CAST(humidity * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 2 THEN humidity END)) END AS h_2,
       CASE WHEN count(CASE WHEN device_id = 3 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 3 THEN CAST(temperature * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 3 THEN temperature END)) END AS t_3,
       CASE WHEN count(CASE WHEN device_id = 3 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 3 THEN CAST(humidity * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 3 THEN humidity END)) END AS h_3,
       CASE WHEN count(CASE WHEN device_id = 4 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 4 THEN CAST(temperature * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 4 THEN temperature END)) END AS t_4,
       CASE WHEN count(CASE WHEN device_id = 4 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 4 THEN CAST(humidity * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 4 THEN humidity END)) END AS h_4,
       CASE WHEN count(CASE WHEN device_id = 5 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 5 THEN CAST(temperature * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 5 THEN temperature END)) END AS t_5,
       CASE WHEN count(CASE WHEN device_id = 5 THEN 1 END) > 0 THEN CAST(sum(CASE WHEN device_id = 5 THEN CAST(humidity * 100 AS BIGINT) END) AS DOUBLE) / (100 * count(CASE WHEN device_id = 5 THEN humidity END)) END AS h_5
FROM sensor_readings
WHERE device_id IN (1, 2, 3, 4, 5)
  AND recorded_at BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY 1 ORDER BY 1
