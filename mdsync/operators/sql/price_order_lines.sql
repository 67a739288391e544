WITH customers AS (
  SELECT name, customer_group, coalesce(nullif(default_price_list, ''), 'DETAL') AS price_list FROM customer_master
),
levels AS (
  SELECT detail, parent_name, amount FROM master_row WHERE doctype = 'level'
  QUALIFY row_number() OVER (PARTITION BY detail, parent_name ORDER BY name) = 1
),
lines AS (
  SELECT o.name, o.item_code, o.qty, CAST(o.creation AS DATE) AS day, coalesce(c.price_list, 'DETAL') AS price_list,
         coalesce(l.amount, 0) AS discount
  FROM order_line o LEFT JOIN customers c ON c.name = o.customer LEFT JOIN item_master i ON i.name = o.item_code
  LEFT JOIN levels l ON l.detail = c.customer_group AND l.parent_name = i.item_class
),
rated AS (
  SELECT l.*, p.price_list_rate AS rate
  FROM lines l LEFT JOIN item_price p
    ON p.item_code = l.item_code AND p.price_list = l.price_list AND p.valid_from <= l.day
  QUALIFY row_number() OVER (PARTITION BY l.name ORDER BY p.valid_from DESC NULLS LAST, p.name) = 1
),
net AS (
  SELECT *, CAST(round(CAST(rate AS DECIMAL(20,9)) * CAST(100 - discount AS DECIMAL(18,9)), 4) AS DECIMAL(25,4)) * CAST(0.01 AS DECIMAL(2,2)) AS net_rate
  FROM rated
)
SELECT name, price_list, rate, discount, net_rate, CAST(round(CAST(qty AS DECIMAL(19,9)) * CAST(net_rate AS DECIMAL(19,6)), 6) AS DECIMAL(38,6)) AS amount
FROM net
