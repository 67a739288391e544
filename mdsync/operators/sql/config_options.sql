WITH d0 AS (SELECT DISTINCT snapshot_id, envelope, _ord, CASE WHEN json_valid(body) THEN body END AS body FROM small_feed),
d AS (SELECT * FROM d0 WHERE json_type(body) = 'OBJECT')
SELECT snapshot_id, 'store' AS kind, _ord, coalesce(body->>'IdWarehouse', '') || '|' || coalesce(body->>'WarehouseName', '') AS label FROM d WHERE envelope = 'Warehouses'
UNION ALL
SELECT snapshot_id, 'order' AS kind, _ord, coalesce(body->>'IdOrder', '') || '|' || coalesce(body->>'OrderType', '') AS label FROM d WHERE envelope = 'Orders'
UNION ALL
SELECT snapshot_id, 'customer_class' AS kind, _ord, coalesce(body->>'IdClass', '') || '|' || coalesce(body->>'ClassDescription', '') AS label FROM d WHERE envelope = 'CustomerClass'
UNION ALL
SELECT snapshot_id, 'price_level' AS kind, _ord, coalesce(body->>'IdPriceLevel', '') AS label FROM d WHERE envelope = 'PriceLevels'
