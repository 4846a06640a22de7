-- Rules appended by provisions from the device's owner, up to the first unknown type.
WITH acc AS (
  SELECT o.seq, o.device_id, o.requested_at, o.alert_rules FROM device_ops o
  JOIN devices d ON d.id = o.device_id AND d.user_id = o.actor_id
  WHERE o.op = 'provision'
), el AS (
  SELECT seq, device_id, requested_at, CAST(g.i - 1 AS INT) AS pos, alert_rules[g.i] AS r
  FROM acc, LATERAL (SELECT unnest(range(1, len(coalesce(alert_rules, [])) + 1)) AS i) g
), typed AS (
  SELECT *, coalesce(r.type, 'temperature_high') AS t FROM el
), cut AS (
  SELECT *, min(CASE WHEN t NOT IN ('temperature_high', 'temperature_low', 'humidity_high', 'humidity_low') THEN pos END)
              OVER (PARTITION BY seq) AS bad FROM typed
)
SELECT seq, pos, device_id, t AS alert_type, coalesce(r.threshold, 0) AS threshold_value,
       coalesce(r.hysteresis, 2.00) AS hysteresis, 'active' AS status, requested_at AS created_at
FROM cut WHERE bad IS NULL OR pos < bad
