-- Devices with their owner's username.
SELECT d.id AS device_id, d.user_id, d.device_name, d.is_active, u.username AS owner_username
FROM devices d JOIN users u ON u.id = d.user_id
