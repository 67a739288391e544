SELECT 'link' AS kind, 'item_master' AS table_name, 'item_group' AS column_name, name, item_group AS value FROM item_master WHERE item_group <> '' AND item_group NOT IN (SELECT name FROM master_row WHERE doctype = 'item_group')
UNION
SELECT 'link' AS kind, 'item_master' AS table_name, 'stock_uom' AS column_name, name, stock_uom AS value FROM item_master WHERE stock_uom <> '' AND stock_uom NOT IN (SELECT name FROM master_row WHERE doctype = 'uom')
UNION
SELECT 'link' AS kind, 'item_price' AS table_name, 'item_code' AS column_name, name, item_code AS value FROM item_price WHERE item_code <> '' AND item_code NOT IN (SELECT name FROM item_master)
UNION
SELECT 'link' AS kind, 'item_price' AS table_name, 'price_list' AS column_name, name, price_list AS value FROM item_price WHERE price_list <> '' AND price_list NOT IN (SELECT name FROM master_row WHERE doctype = 'price_list')
UNION
SELECT 'link' AS kind, 'item_child' AS table_name, 'parent' AS column_name, name, parent AS value FROM item_child WHERE parent <> '' AND parent NOT IN (SELECT name FROM item_master)
UNION
SELECT 'link' AS kind, 'item_child' AS table_name, 'uom' AS column_name, name, uom AS value FROM item_child WHERE uom <> '' AND uom NOT IN (SELECT name FROM master_row WHERE doctype = 'uom')
UNION
SELECT 'link' AS kind, 'item_child' AS table_name, 'default_warehouse' AS column_name, name, default_warehouse AS value FROM item_child WHERE default_warehouse <> '' AND default_warehouse NOT IN (SELECT name FROM master_row WHERE doctype = 'warehouse')
UNION
SELECT 'link' AS kind, 'item_child' AS table_name, 'default_price_list' AS column_name, name, default_price_list AS value FROM item_child WHERE default_price_list <> '' AND default_price_list NOT IN (SELECT name FROM master_row WHERE doctype = 'price_list')
UNION
SELECT 'link' AS kind, 'customer_master' AS table_name, 'customer_group' AS column_name, name, customer_group AS value FROM customer_master WHERE customer_group <> '' AND customer_group NOT IN (SELECT name FROM master_row WHERE doctype = 'customer_group')
UNION
SELECT 'link' AS kind, 'customer_master' AS table_name, 'default_price_list' AS column_name, name, default_price_list AS value FROM customer_master WHERE default_price_list <> '' AND default_price_list NOT IN (SELECT name FROM master_row WHERE doctype = 'price_list')
UNION
SELECT 'link' AS kind, 'order_line' AS table_name, 'customer' AS column_name, name, customer AS value FROM order_line WHERE customer <> '' AND customer NOT IN (SELECT name FROM customer_master)
UNION
SELECT 'link' AS kind, 'order_line' AS table_name, 'item_code' AS column_name, name, item_code AS value FROM order_line WHERE item_code <> '' AND item_code NOT IN (SELECT name FROM item_master)
UNION
SELECT 'link' AS kind, 'order_line' AS table_name, 'confirm_status' AS column_name, name, confirm_status AS value FROM order_line WHERE confirm_status <> '' AND confirm_status NOT IN (SELECT name FROM master_row WHERE doctype = 'confirm_status')
UNION
SELECT 'link' AS kind, 'weekly_schedule' AS table_name, 'parent_name' AS column_name, name, parent_name AS value FROM master_row WHERE doctype = 'weekly_schedule' AND parent_name <> '' AND parent_name NOT IN (SELECT name FROM master_row WHERE doctype = 'shipping_type')
UNION
SELECT 'link', 'customer_master', 'shipping_methods', name, m FROM (SELECT name, unnest(shipping_methods) AS m FROM customer_master)
  WHERE m <> '' AND m NOT IN (SELECT name FROM master_row WHERE doctype = 'shipping_type')
UNION
SELECT 'unique', 'item_master', 'item_code', name, item_code FROM item_master
  WHERE item_code IN (SELECT item_code FROM item_master GROUP BY 1 HAVING count(*) > 1) AND item_code <> ''
UNION
SELECT 'required', 'customer_master', 'shipping_methods', name, '' FROM customer_master
  WHERE len(list_filter(shipping_methods, lambda m: coalesce(m, '') = '')) > 0
UNION
SELECT 'required', 'weekly_schedule', 'title', name, '' FROM master_row WHERE doctype = 'weekly_schedule' AND coalesce(title, '') = ''
UNION
SELECT 'enum', 'weekly_schedule', 'title', name, title FROM master_row WHERE doctype = 'weekly_schedule' AND title <> ''
  AND title NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
