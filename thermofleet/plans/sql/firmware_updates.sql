-- Newest current release per device type and whether the installed version differs.
WITH latest AS (
  SELECT device_type, arg_max(version, (created_at, id)) AS latest_version
  FROM ota_firmware WHERE is_current GROUP BY device_type
)
SELECT d.id AS device_id, d.device_type, d.firmware_version, l.latest_version,
       coalesce(l.latest_version IS NOT NULL AND d.firmware_version IS DISTINCT FROM l.latest_version, false) AS update_available
FROM devices d LEFT JOIN latest l ON l.device_type = d.device_type
