WITH carr AS (
  SELECT snapshot_id, _ord, coalesce(jbody->>'ShipmentMethod', '') AS "ShipmentMethod", coalesce(jbody->>'Conveyor', '') AS "Conveyor", coalesce(jbody->>'Monday', '') AS "Monday", coalesce(jbody->>'Tuesday', '') AS "Tuesday", coalesce(jbody->>'Wednesday', '') AS "Wednesday", coalesce(jbody->>'Thursday', '') AS "Thursday", coalesce(jbody->>'Friday', '') AS "Friday", coalesce(jbody->>'Saturday', '') AS "Saturday", coalesce(jbody->>'Sunday', '') AS "Sunday"
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM (SELECT DISTINCT * FROM small_feed))
  WHERE envelope = 'Conveyors' AND json_type(jbody) = 'OBJECT'
),
flags AS (
  SELECT snapshot_id, ShipmentMethod, _ord, 'Monday' AS day, "Monday" = '1' AS on_ FROM carr WHERE ShipmentMethod <> ''
  UNION ALL SELECT snapshot_id, ShipmentMethod, _ord, 'Tuesday' AS day, "Tuesday" = '1' AS on_ FROM carr WHERE ShipmentMethod <> ''
  UNION ALL SELECT snapshot_id, ShipmentMethod, _ord, 'Wednesday' AS day, "Wednesday" = '1' AS on_ FROM carr WHERE ShipmentMethod <> ''
  UNION ALL SELECT snapshot_id, ShipmentMethod, _ord, 'Thursday' AS day, "Thursday" = '1' AS on_ FROM carr WHERE ShipmentMethod <> ''
  UNION ALL SELECT snapshot_id, ShipmentMethod, _ord, 'Friday' AS day, "Friday" = '1' AS on_ FROM carr WHERE ShipmentMethod <> ''
  UNION ALL SELECT snapshot_id, ShipmentMethod, _ord, 'Saturday' AS day, "Saturday" = '1' AS on_ FROM carr WHERE ShipmentMethod <> ''
  UNION ALL SELECT snapshot_id, ShipmentMethod, _ord, 'Sunday' AS day, "Sunday" = '1' AS on_ FROM carr WHERE ShipmentMethod <> ''
),
per AS (
  SELECT snapshot_id, ShipmentMethod, day, arg_max(on_, _ord) AS enabled, bool_or(NOT on_) AS any_off FROM flags GROUP BY ALL
),
stored AS (
  SELECT parent_name AS ShipmentMethod, title AS day, min(name) AS sname, min(detail) AS stime, min(amount) AS scut
  FROM master_row WHERE doctype = 'weekly_schedule' GROUP BY ALL
)
SELECT p.snapshot_id, coalesce(s.sname, p.ShipmentMethod || ':' || p.day) AS name, p.ShipmentMethod AS shipment_method,
       p.day, p.enabled,
       CASE WHEN NOT p.any_off AND s.sname IS NOT NULL THEN s.stime ELSE '23:59:59' END AS delivery_time,
       CASE WHEN NOT p.any_off AND s.sname IS NOT NULL THEN CAST(s.scut AS INTEGER) ELSE 0 END AS cut_off
FROM per p LEFT JOIN stored s ON s.ShipmentMethod = p.ShipmentMethod AND s.day = p.day
