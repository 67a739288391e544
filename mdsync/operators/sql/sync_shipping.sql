WITH v AS (WITH srows AS (
  SELECT DISTINCT snapshot_id, _ord, coalesce(CustomerNumber, '') AS CustomerNumber,
         coalesce(ShippingMethods, '') AS ShippingMethods
  FROM shipping_feed
),
checked AS (
  SELECT s.*, (s.CustomerNumber IN (SELECT name FROM customer_master)
               AND s.ShippingMethods IN (SELECT name FROM master_row WHERE doctype = 'shipping_type')) AS is_valid
  FROM srows s
)
SELECT snapshot_id, _ord, CustomerNumber, ShippingMethods, is_valid,
       CASE WHEN NOT is_valid THEN CustomerNumber || ':' || ShippingMethods END AS reject_text
FROM checked),
r AS (WITH srows AS (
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
)
SELECT * FROM repl),
srows AS (SELECT DISTINCT snapshot_id, _ord, coalesce(CustomerNumber, '') AS c FROM shipping_feed),
ok AS (
  SELECT s.snapshot_id, s._ord, s.CustomerNumber AS c,
         lag(s.CustomerNumber) OVER (PARTITION BY s.snapshot_id ORDER BY s._ord) AS prev
  FROM v s WHERE s.is_valid
)
SELECT t.snapshot_id, CAST(count(*) AS BIGINT) AS total_items,
  CAST(coalesce((SELECT count(*) FROM ok WHERE ok.snapshot_id = t.snapshot_id AND (prev IS NULL OR prev <> c)), 0) AS BIGINT) AS count_cust_upd,
  CAST(count(*) FILTER (WHERE NOT t.is_valid) AS BIGINT) AS reject_count,
  coalesce((SELECT string_agg(reject_text, ',' ORDER BY _ord) FROM
            (SELECT * FROM v x WHERE x.snapshot_id = t.snapshot_id AND NOT x.is_valid ORDER BY _ord LIMIT 100)), '') AS mess_error
FROM v t GROUP BY t.snapshot_id
