WITH st AS (
  SELECT snapshot_id, IdItem, coalesce(Warehouse, '') AS Warehouse,
         TRY_CAST(regexp_extract(Quantity, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS q,
         coalesce(TRY_CAST(regexp_extract(QuantityDis, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), 0) AS qd
  FROM (SELECT DISTINCT * FROM stock_feed) WHERE IdItem <> ''
),
newest AS (
  SELECT * FROM st WHERE q IS NOT NULL
  QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY IdItem)
)
SELECT Warehouse AS warehouse, IdItem AS item, snapshot_id, CAST(sum(q) AS DECIMAL(31,9)) AS quantity,
       CAST(sum(qd) AS DECIMAL(31,9)) AS quantity_dis
FROM newest GROUP BY ALL
