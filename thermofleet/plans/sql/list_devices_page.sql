-- First page (20) of owned devices by created_at, id descending, with latest reading and paging totals.
WITH listed AS (
  SELECT d.id AS device_id, d.device_name, u.username AS owner_username, d.created_at
  FROM devices d JOIN users u ON u.id = d.user_id
), last AS (
  SELECT device_id, temperature, humidity, recorded_at,
         recorded_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 600 SECOND AS is_online
  FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY recorded_at DESC, id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY l.created_at DESC, l.device_id DESC) AS INT) AS rank, l.device_id, l.device_name,
       l.owner_username, l.created_at, r.temperature AS latest_temperature, r.humidity AS latest_humidity,
       r.recorded_at AS latest_recorded_at, coalesce(r.is_online, false) AS is_online,
       (SELECT count(*) FROM listed) AS total_items, CAST(ceil((SELECT count(*) FROM listed) / 20.0) AS BIGINT) AS total_pages
FROM listed l LEFT JOIN last r ON r.device_id = l.device_id
ORDER BY l.created_at DESC, l.device_id DESC LIMIT 20
