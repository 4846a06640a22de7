-- The ten newest fired alerts with device name and rule type.
SELECT CAST(row_number() OVER (ORDER BY h.triggered_at DESC, h.id DESC) AS INT) AS rank, h.id, h.device_id, d.device_name,
       a.alert_type, h.value, h.threshold, h.triggered_at, h.status
FROM alert_history h JOIN alerts a ON a.id = h.alert_id JOIN devices d ON d.id = h.device_id
ORDER BY h.triggered_at DESC, h.id DESC LIMIT 10
