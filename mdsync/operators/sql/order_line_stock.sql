WITH st AS (
  SELECT snapshot_id, coalesce(IdItem, '') AS IdItem, coalesce(Warehouse, '') AS Warehouse,
         TRY_CAST(regexp_extract(Quantity, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS q, coalesce(TRY_CAST(regexp_extract(QuantityDis, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), 0) AS qd
  FROM (SELECT DISTINCT * FROM stock_feed) WHERE TRY_CAST(regexp_extract(Quantity, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) IS NOT NULL
),
sums AS (
  SELECT snapshot_id, IdItem, sum(q) AS q, sum(qd) AS qd FROM st
  WHERE Warehouse IN (SELECT split_part(store_main, '|', 1) FROM sync_setup WHERE is_active)
  GROUP BY ALL
),
snaps AS (SELECT DISTINCT snapshot_id FROM stock_feed)
SELECT s.snapshot_id, o.name, o.item_code, CAST(coalesce(o.quantity, u.q, 0) AS DECIMAL(31,9)) AS quantity,
       CAST(coalesce(o.quantity_dis, u.qd, 0) AS DECIMAL(31,9)) AS quantity_dis
FROM snaps s CROSS JOIN order_line o LEFT JOIN sums u ON u.snapshot_id = s.snapshot_id AND u.IdItem = o.item_code
