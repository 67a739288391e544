WITH s AS (SELECT DISTINCT * FROM stock_feed)
SELECT snapshot_id, _ord, coalesce(IdItem, '') AS IdItem, coalesce(Warehouse, '') AS Warehouse,
       TRY_CAST(regexp_extract(Quantity, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS Quantity, TRY_CAST(regexp_extract(QuantityDis, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS QuantityDis,
       TRY_CAST(regexp_extract(Quantity, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) IS NOT NULL AS is_valid
FROM s
