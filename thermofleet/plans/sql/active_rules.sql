-- Active rules per device ranked by last trigger (newest first, never last), then id.
SELECT device_id, CAST(row_number() OVER (PARTITION BY device_id ORDER BY last_triggered DESC NULLS LAST, id) AS INT) AS rank,
       id, alert_type, threshold_value, hysteresis, last_triggered, trigger_count
FROM alerts WHERE status = 'active'
