-- Readings that breach an active rule of their device (strict, null hysteresis as 0).
SELECT r.id AS reading_id, a.id AS alert_id, r.device_id, a.alert_type,
       CASE WHEN a.alert_type LIKE 'temperature%' THEN r.temperature ELSE r.humidity END AS value,
       a.threshold_value, r.recorded_at, r.received_at, r.is_synced_late
FROM sensor_readings r JOIN alerts a ON a.device_id = r.device_id AND a.status = 'active'
WHERE CASE a.alert_type
        WHEN 'temperature_high' THEN r.temperature > a.threshold_value + coalesce(a.hysteresis, 0)
        WHEN 'humidity_high' THEN r.humidity > a.threshold_value + coalesce(a.hysteresis, 0)
        WHEN 'temperature_low' THEN r.temperature < a.threshold_value - coalesce(a.hysteresis, 0)
        ELSE r.humidity < a.threshold_value - coalesce(a.hysteresis, 0) END
