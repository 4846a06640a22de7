-- Latching alarm per active rule: readings at which the state switches.
WITH ev AS (
  SELECT a.id AS alert_id, r.id AS reading_id, r.device_id, r.recorded_at,
         CASE WHEN a.alert_type LIKE 'temperature%' THEN r.temperature ELSE r.humidity END AS value,
         a.alert_type, a.threshold_value AS thr, coalesce(a.hysteresis, 0) AS m
  FROM sensor_readings r JOIN alerts a ON a.device_id = r.device_id AND a.status = 'active'
), sig AS (
  SELECT *, CASE WHEN alert_type IN ('temperature_high', 'humidity_high')
                 THEN CASE WHEN value > thr THEN true WHEN value < thr - m THEN false END
                 ELSE CASE WHEN value < thr THEN true WHEN value > thr + m THEN false END END AS s
  FROM ev
), st AS (
  SELECT *, coalesce(last_value(s IGNORE NULLS) OVER (PARTITION BY alert_id ORDER BY recorded_at, reading_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS is_on
  FROM sig
), ch AS (
  SELECT *, coalesce(lag(is_on) OVER (PARTITION BY alert_id ORDER BY recorded_at, reading_id), false) AS before
  FROM st
)
SELECT alert_id, reading_id, device_id, recorded_at, value, is_on FROM ch WHERE is_on <> before
