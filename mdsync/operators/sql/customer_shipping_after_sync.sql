WITH srows AS (
  SELECT DISTINCT snapshot_id, _ord, coalesce(CustomerNumber, '') AS CustomerNumber,
         coalesce(ShippingMethods, '') AS ShippingMethods
  FROM shipping_feed
),
checked AS (
  SELECT s.*, (s.CustomerNumber IN (SELECT name FROM customer_master)
               AND s.ShippingMethods IN (SELECT name FROM master_row WHERE doctype = 'shipping_type')) AS is_valid
  FROM srows s
),
v AS (
  SELECT snapshot_id, _ord, CustomerNumber AS customer, ShippingMethods AS shipping_method,
         row_number() OVER (PARTITION BY snapshot_id ORDER BY _ord) AS pos,
         lag(CustomerNumber) OVER (PARTITION BY snapshot_id ORDER BY _ord) AS prev
  FROM checked WHERE is_valid
),
starts AS (SELECT *, prev IS NULL OR prev <> customer AS is_start FROM v),
repl AS (
  SELECT s.snapshot_id, s.customer, CAST(s.pos - m.start + 1 AS INTEGER) AS idx, s.shipping_method
  FROM starts s JOIN (SELECT snapshot_id, customer, max(pos) FILTER (WHERE is_start) AS start
                      FROM starts GROUP BY ALL) m USING (snapshot_id, customer)
  WHERE s.pos >= m.start
),
lists AS (
  SELECT snapshot_id, customer, list(shipping_method ORDER BY idx) AS methods FROM repl GROUP BY ALL
),
snaps AS (SELECT DISTINCT snapshot_id FROM shipping_feed)
SELECT s.snapshot_id, c.name, CASE WHEN l.methods IS NOT NULL THEN l.methods ELSE c.shipping_methods END AS shipping_methods
FROM snaps s CROSS JOIN customer_master c
LEFT JOIN lists l ON l.snapshot_id = s.snapshot_id AND l.customer = c.name
