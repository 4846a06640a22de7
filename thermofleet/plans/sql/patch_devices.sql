-- Devices after accepted updates by their owner or an active admin; last non-null value per field.
WITH up AS (
  SELECT o.* FROM device_ops o
  JOIN devices d ON d.id = o.device_id
  JOIN users u ON u.id = o.actor_id AND u.is_active AND (u.role = 'admin' OR d.user_id = o.actor_id)
  WHERE o.op = 'update'
    AND (o.device_name IS NOT NULL OR o.description IS NOT NULL OR o.location IS NOT NULL OR o.is_active IS NOT NULL)
), last AS (
  SELECT device_id,
         arg_max(device_name, (requested_at, seq)) FILTER (WHERE device_name IS NOT NULL) AS device_name,
         arg_max(description, (requested_at, seq)) FILTER (WHERE description IS NOT NULL) AS description,
         arg_max(location, (requested_at, seq)) FILTER (WHERE location IS NOT NULL) AS location,
         arg_max(is_active, (requested_at, seq)) FILTER (WHERE is_active IS NOT NULL) AS is_active,
         max(requested_at) AS updated_at
  FROM up GROUP BY device_id
)
SELECT d.id AS device_id, coalesce(l.device_name, d.device_name) AS device_name,
       coalesce(l.description, d.description) AS description, coalesce(l.location, d.location) AS location,
       coalesce(l.is_active, d.is_active) AS is_active, coalesce(l.updated_at, d.updated_at) AS updated_at
FROM devices d LEFT JOIN last l ON l.device_id = d.id
