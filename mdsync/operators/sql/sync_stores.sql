WITH wh AS (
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
FROM fed f WHERE f.IdWarehouse NOT IN (SELECT name FROM stored)
