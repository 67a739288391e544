WITH runs AS (SELECT DISTINCT snapshot_id FROM small_feed),
ss AS (WITH wh AS (
  SELECT snapshot_id, _ord, coalesce(jbody->>'IdWarehouse', '') AS "IdWarehouse", coalesce(jbody->>'WarehouseName', '') AS "WarehouseName"
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM (SELECT DISTINCT * FROM small_feed))
  WHERE envelope = 'Warehouses' AND json_type(jbody) = 'OBJECT'
),
fed AS (
  SELECT * FROM wh WHERE IdWarehouse <> ''
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, IdWarehouse ORDER BY _ord) = 1
),
snaps AS (SELECT DISTINCT snapshot_id FROM small_feed),
stored AS (SELECT DISTINCT name, title, detail, flag FROM master_row WHERE doctype = 'store')
SELECT s.snapshot_id, st.name AS store_id, st.title AS store_name, st.detail AS store_description,
       NOT EXISTS (SELECT 1 FROM fed f WHERE f.snapshot_id = s.snapshot_id AND f.IdWarehouse = st.name) AS is_deleted
FROM snaps s CROSS JOIN stored st
UNION ALL
SELECT f.snapshot_id, f.IdWarehouse, f.WarehouseName, f.IdWarehouse || '|' || f.WarehouseName, false
FROM fed f WHERE f.IdWarehouse NOT IN (SELECT name FROM stored)),
st AS (SELECT DISTINCT name, flag FROM master_row WHERE doctype = 'store'),
co AS (WITH d0 AS (SELECT DISTINCT snapshot_id, envelope, _ord, CASE WHEN json_valid(body) THEN body END AS body FROM small_feed),
d AS (SELECT * FROM d0 WHERE json_type(body) = 'OBJECT')
SELECT snapshot_id, 'store' AS kind, _ord, coalesce(body->>'IdWarehouse', '') || '|' || coalesce(body->>'WarehouseName', '') AS label FROM d WHERE envelope = 'Warehouses'
UNION ALL
SELECT snapshot_id, 'order' AS kind, _ord, coalesce(body->>'IdOrder', '') || '|' || coalesce(body->>'OrderType', '') AS label FROM d WHERE envelope = 'Orders'
UNION ALL
SELECT snapshot_id, 'customer_class' AS kind, _ord, coalesce(body->>'IdClass', '') || '|' || coalesce(body->>'ClassDescription', '') AS label FROM d WHERE envelope = 'CustomerClass'
UNION ALL
SELECT snapshot_id, 'price_level' AS kind, _ord, coalesce(body->>'IdPriceLevel', '') AS label FROM d WHERE envelope = 'PriceLevels'),
bad AS (WITH d0 AS (SELECT DISTINCT snapshot_id, envelope, _ord, CASE WHEN json_valid(body) THEN body END AS body FROM small_feed),
d AS (SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS is_object FROM d0)
SELECT snapshot_id, envelope, _ord,
       CASE WHEN NOT is_object THEN 'bad_json'
            WHEN envelope = 'Levels' AND TRY_CAST(regexp_extract((CASE WHEN is_object THEN body->>'DiscountPercentage' END), '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       CASE WHEN is_object THEN CASE envelope WHEN 'Levels' THEN coalesce(body->>'IdLevel', '') WHEN 'Conveyors' THEN coalesce(body->>'ShipmentMethod', '') WHEN 'Warehouses' THEN coalesce(body->>'IdWarehouse', '') WHEN 'PriceLevels' THEN coalesce(body->>'IdPriceLevel', '') WHEN 'Orders' THEN coalesce(body->>'IdOrder', '') WHEN 'CustomerClass' THEN coalesce(body->>'IdClass', '') END END AS key_text
FROM d)
SELECT r.snapshot_id,
  CAST((SELECT count(*) FROM ss WHERE ss.snapshot_id = r.snapshot_id AND ss.store_id NOT IN (SELECT name FROM st)) AS BIGINT) AS stores_added,
  CAST((SELECT count(*) FROM ss WHERE ss.snapshot_id = r.snapshot_id AND ss.is_deleted) AS BIGINT) AS stores_deleted,
  CAST((SELECT count(*) FROM ss JOIN st ON st.name = ss.store_id WHERE ss.snapshot_id = r.snapshot_id AND st.flag AND NOT ss.is_deleted) AS BIGINT) AS stores_revived,
  CAST((SELECT count(*) FROM co WHERE co.snapshot_id = r.snapshot_id AND kind = 'store') AS BIGINT) AS store_options,
  CAST((SELECT count(*) FROM co WHERE co.snapshot_id = r.snapshot_id AND kind = 'price_level') AS BIGINT) AS price_level_options,
  CAST((SELECT count(*) FROM co WHERE co.snapshot_id = r.snapshot_id AND kind = 'order') AS BIGINT) AS order_options,
  CAST((SELECT count(*) FROM co WHERE co.snapshot_id = r.snapshot_id AND kind = 'customer_class') AS BIGINT) AS class_options,
  CAST((SELECT count(*) FROM bad WHERE bad.snapshot_id = r.snapshot_id AND status = 'bad_json') AS BIGINT) AS bad_bodies
FROM runs r
