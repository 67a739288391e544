SELECT name, CASE WHEN default_price_list IS NULL OR default_price_list = '' THEN 'Standard Selling'
                  ELSE default_price_list END AS price_list
FROM customer_master
