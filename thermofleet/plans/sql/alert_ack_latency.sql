-- Per device: acknowledged alerts and mean / longest seconds from firing to acknowledgement.
SELECT device_id, count(*) AS acknowledged,
       avg(CAST(epoch(acknowledged_at) - epoch(triggered_at) AS DOUBLE)) AS avg_seconds,
       max(CAST(epoch(acknowledged_at) - epoch(triggered_at) AS BIGINT)) AS max_seconds
FROM alert_history
WHERE acknowledged_at IS NOT NULL AND acknowledged_at >= triggered_at
GROUP BY device_id
