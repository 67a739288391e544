WITH srows AS (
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
FROM checked
