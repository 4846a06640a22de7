-- Waits for the status changes that admins' actions made, replayed as the first effective action of each kind.
WITH valid AS (
  SELECT x.*, lower(trim(x.action)) AS verb FROM alert_actions x
  WHERE lower(trim(x.action)) IN ('acknowledge', 'resolve')
    AND x.actor_id IN (SELECT id FROM users WHERE role = 'admin' AND is_active)
), ranked AS (
  SELECT h.alert_id, h.triggered_at, h.status, v.actor_id, v.acted_at, v.verb,
         row_number() OVER (PARTITION BY h.id, v.verb ORDER BY v.acted_at, v.action_id) AS nth,
         count(*) FILTER (WHERE v.verb = 'resolve') OVER (PARTITION BY h.id ORDER BY v.acted_at, v.action_id ROWS UNBOUNDED PRECEDING) AS resolves_so_far
  FROM alert_history h JOIN valid v ON v.history_id = h.id
), done AS (
  SELECT alert_id, actor_id AS admin_id, verb, epoch(acted_at)::BIGINT - epoch(triggered_at)::BIGINT AS s FROM ranked
  WHERE nth = 1 AND ((verb = 'acknowledge' AND status = 'active' AND resolves_so_far = 0)
                  OR (verb = 'resolve' AND status IN ('active', 'acknowledged')))
)
SELECT alert_id, admin_id,
       count(*) FILTER (WHERE verb = 'acknowledge') AS acknowledged,
       avg(s) FILTER (WHERE verb = 'acknowledge') AS avg_ack_s, max(s) FILTER (WHERE verb = 'acknowledge') AS max_ack_s,
       count(*) FILTER (WHERE verb = 'resolve') AS resolved,
       avg(s) FILTER (WHERE verb = 'resolve') AS avg_resolve_s, max(s) FILTER (WHERE verb = 'resolve') AS max_resolve_s
FROM done GROUP BY alert_id, admin_id
