-- Per device: active and acknowledged alerts of its rules, last alert time, sorted distinct rule types.
WITH h AS (
  SELECT a.device_id, count(*) FILTER (WHERE h.status = 'active') AS act,
         count(*) FILTER (WHERE h.status = 'acknowledged') AS ack, max(h.triggered_at) AS last
  FROM alert_history h JOIN alerts a ON a.id = h.alert_id GROUP BY a.device_id
), t AS (
  SELECT device_id, string_agg(DISTINCT alert_type, ', ' ORDER BY alert_type) AS types FROM alerts GROUP BY device_id
)
SELECT d.id AS device_id, d.device_name, coalesce(h.act, 0) AS active_alerts, coalesce(h.ack, 0) AS acknowledged_alerts,
       h.last AS last_alert_time, t.types AS alert_types
FROM devices d LEFT JOIN h ON h.device_id = d.id LEFT JOIN t ON t.device_id = d.id
