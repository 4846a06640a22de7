-- Per device owner, the ten newest alerts on devices they own.
SELECT * FROM (
  SELECT d.user_id, CAST(row_number() OVER (PARTITION BY d.user_id ORDER BY h.triggered_at DESC, h.id DESC) AS INT) AS rank,
         h.id, h.device_id, d.device_name, a.alert_type, h.value, h.triggered_at, h.status
  FROM alert_history h JOIN alerts a ON a.id = h.alert_id JOIN devices d ON d.id = h.device_id
  WHERE d.user_id IN (SELECT id FROM users)
) WHERE rank <= 10
