-- Devices after accepted deletions, with the rules and alert history removed by cascade.
WITH del AS (
  SELECT o.device_id, max(o.requested_at) AS deleted FROM device_ops o
  JOIN devices d ON d.id = o.device_id
  JOIN users u ON u.id = o.actor_id AND u.is_active AND (u.role = 'admin' OR d.user_id = o.actor_id)
  WHERE o.op = 'delete' GROUP BY o.device_id
), r AS (
  SELECT a.device_id, count(*) AS n FROM alerts a WHERE a.device_id IN (SELECT device_id FROM del) GROUP BY 1
), h AS (
  SELECT a.device_id, count(*) AS n FROM alert_history x JOIN alerts a ON a.id = x.alert_id
  WHERE a.device_id IN (SELECT device_id FROM del) GROUP BY 1
)
SELECT d.id AS device_id, CASE WHEN del.device_id IS NOT NULL THEN false ELSE d.is_active END AS is_active,
       coalesce(del.deleted, d.deleted_at) AS deleted_at, coalesce(r.n, 0) AS rules_removed, coalesce(h.n, 0) AS history_removed
FROM devices d LEFT JOIN del ON del.device_id = d.id LEFT JOIN r ON r.device_id = d.id LEFT JOIN h ON h.device_id = d.id
