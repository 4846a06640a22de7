-- Alert history after valid admin actions: first acknowledgement while active, any resolve closes.
WITH valid AS (
  SELECT x.*, lower(trim(x.action)) AS verb FROM alert_actions x
  WHERE lower(trim(x.action)) IN ('acknowledge', 'resolve')
    AND x.actor_id IN (SELECT id FROM users WHERE role = 'admin' AND is_active)
    AND x.history_id IN (SELECT id FROM alert_history)
), firsts AS (
  SELECT history_id,
         arg_min(acted_at, (acted_at, action_id)) FILTER (WHERE verb = 'acknowledge') AS ack_at,
         arg_min(actor_id, (acted_at, action_id)) FILTER (WHERE verb = 'acknowledge') AS ack_by,
         min((acted_at, action_id)) FILTER (WHERE verb = 'acknowledge') AS ack_key,
         min((acted_at, action_id)) FILTER (WHERE verb = 'resolve') AS res_key
  FROM valid GROUP BY history_id
), j AS (
  SELECT h.*, f.ack_at, f.ack_by,
         h.status = 'active' AND f.ack_key IS NOT NULL AND (f.res_key IS NULL OR f.ack_key < f.res_key) AS ack_applies,
         h.status IN ('active', 'acknowledged') AND f.res_key IS NOT NULL AS resolves
  FROM alert_history h LEFT JOIN firsts f ON f.history_id = h.id
)
SELECT id, alert_id, device_id, triggered_at,
       CASE WHEN coalesce(resolves, false) THEN 'resolved' WHEN coalesce(ack_applies, false) THEN 'acknowledged' ELSE status END AS status,
       CASE WHEN coalesce(ack_applies, false) THEN ack_at ELSE acknowledged_at END AS acknowledged_at,
       CASE WHEN coalesce(ack_applies, false) THEN ack_by ELSE acknowledged_by END AS acknowledged_by
FROM j
