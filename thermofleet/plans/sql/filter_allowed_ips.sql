-- Requests from 10.0.0.0/8 or 192.168.0.0/16 (dotted IPv4, parts 0..255).
WITH p AS (
  SELECT request_id, received_at, ip,
         regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', ['a', 'b', 'c', 'd']) AS o
  FROM requests WHERE regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
)
SELECT request_id, received_at, ip FROM p
WHERE CAST(o.a AS INT) <= 255 AND CAST(o.b AS INT) <= 255 AND CAST(o.c AS INT) <= 255 AND CAST(o.d AS INT) <= 255
  AND (CAST(o.a AS INT) = 10 OR (CAST(o.a AS INT) = 192 AND CAST(o.b AS INT) = 168))
