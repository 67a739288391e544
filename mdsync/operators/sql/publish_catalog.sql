WITH stock AS (
  SELECT IdItem, sum(TRY_CAST(regexp_extract(Quantity, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9))) AS q
  FROM (SELECT DISTINCT * FROM stock_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM stock_feed))
  WHERE Warehouse IN (SELECT split_part(store_main, '|', 1) FROM sync_setup WHERE is_active)
  GROUP BY IdItem
),
attrs AS (
  SELECT parent, list({'attribute': CASE attribute WHEN 'color' THEN 'SubCategoria' WHEN 'type' THEN 'Categoria' ELSE attribute END,
                       'value': value} ORDER BY idx, name) AS attributes
  FROM item_child WHERE parentfield = 'item_attributes' GROUP BY parent
),
units AS (
  SELECT parent, list({'uom': uom, 'conversion_factor': conversion_factor} ORDER BY idx, name) AS units
  FROM item_child WHERE parentfield = 'uoms' GROUP BY parent
),
chosen AS (
  SELECT p.item_code, p.price_list, l.currency, p.price_list_rate AS rate
  FROM item_price p JOIN (SELECT DISTINCT name, currency FROM master_row WHERE doctype = 'price_list' AND flag) l
    ON l.name = p.price_list
  QUALIFY row_number() OVER (PARTITION BY p.item_code, p.price_list ORDER BY p.valid_from DESC, p.name) = 1
),
prices AS (
  SELECT item_code, list({'price_list': price_list, 'currency': currency, 'rate': rate} ORDER BY price_list) AS prices
  FROM chosen GROUP BY item_code
)
SELECT m.name, m.item_name, m.item_group, m.sku, m.full_description, coalesce(a.attributes, []) AS attributes,
       coalesce(u.units, []) AS units, coalesce(p.prices, []) AS prices, CAST(coalesce(s.q, 0) AS DECIMAL(31,9)) AS quantity
FROM item_master m LEFT JOIN attrs a ON a.parent = m.name LEFT JOIN units u ON u.parent = m.name
LEFT JOIN prices p ON p.item_code = m.name LEFT JOIN stock s ON s.IdItem = m.name
WHERE NOT m.disabled
