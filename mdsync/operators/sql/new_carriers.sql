WITH carr AS (
  SELECT snapshot_id, _ord, coalesce(jbody->>'ShipmentMethod', '') AS "ShipmentMethod", coalesce(jbody->>'Conveyor', '') AS "Conveyor", coalesce(jbody->>'Monday', '') AS "Monday", coalesce(jbody->>'Tuesday', '') AS "Tuesday", coalesce(jbody->>'Wednesday', '') AS "Wednesday", coalesce(jbody->>'Thursday', '') AS "Thursday", coalesce(jbody->>'Friday', '') AS "Friday", coalesce(jbody->>'Saturday', '') AS "Saturday", coalesce(jbody->>'Sunday', '') AS "Sunday"
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM (SELECT DISTINCT * FROM small_feed))
  WHERE envelope = 'Conveyors' AND json_type(jbody) = 'OBJECT'
)
SELECT snapshot_id, ShipmentMethod AS name, ShipmentMethod AS shipment_method, Conveyor AS conveyor
FROM carr WHERE ShipmentMethod <> ''
  AND ShipmentMethod NOT IN (SELECT name FROM master_row WHERE doctype = 'shipping_type')
QUALIFY row_number() OVER (PARTITION BY snapshot_id, ShipmentMethod ORDER BY _ord) = 1
