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
snaps AS (SELECT DISTINCT snapshot_id FROM stock_feed),
lines AS (
  SELECT name, item_code, greatest(qty, 0) AS wanted, sum(greatest(qty, 0)) OVER (
    PARTITION BY item_code ORDER BY creation, name ROWS UNBOUNDED PRECEDING) - greatest(qty, 0) AS earlier
  FROM order_line WHERE confirm_status = 'C'
),
shares AS (
  SELECT s.snapshot_id, o.name, o.item_code, o.wanted,
         greatest(least(o.wanted, greatest(coalesce(u.q, 0), 0) - o.earlier), 0) AS allocated
  FROM snaps s CROSS JOIN lines o LEFT JOIN sums u ON u.snapshot_id = s.snapshot_id AND u.IdItem = o.item_code
)
SELECT snapshot_id, name, item_code, allocated, wanted - allocated AS short FROM shares
