-- Device and time keys stored more than once.
SELECT device_id, recorded_at, count(*) AS copies, count(DISTINCT (temperature, humidity)) AS value_variants,
       min(id) AS first_id, max(received_at) AS last_received
FROM sensor_readings GROUP BY 1, 2 HAVING count(*) > 1
