SELECT 'item_feed' AS feed, a.snapshot_id, a.n AS rows, a.n - b.n AS repeated
FROM (SELECT snapshot_id, count(*) AS n FROM item_feed GROUP BY 1) a
JOIN (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT * FROM item_feed) GROUP BY 1) b USING (snapshot_id)
UNION ALL
SELECT 'stock_feed' AS feed, a.snapshot_id, a.n AS rows, a.n - b.n AS repeated
FROM (SELECT snapshot_id, count(*) AS n FROM stock_feed GROUP BY 1) a
JOIN (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT * FROM stock_feed) GROUP BY 1) b USING (snapshot_id)
UNION ALL
SELECT 'customer_feed' AS feed, a.snapshot_id, a.n AS rows, a.n - b.n AS repeated
FROM (SELECT snapshot_id, count(*) AS n FROM customer_feed GROUP BY 1) a
JOIN (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY 1) b USING (snapshot_id)
UNION ALL
SELECT 'shipping_feed' AS feed, a.snapshot_id, a.n AS rows, a.n - b.n AS repeated
FROM (SELECT snapshot_id, count(*) AS n FROM shipping_feed GROUP BY 1) a
JOIN (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT * FROM shipping_feed) GROUP BY 1) b USING (snapshot_id)
UNION ALL
SELECT 'small_feed' AS feed, a.snapshot_id, a.n AS rows, a.n - b.n AS repeated
FROM (SELECT snapshot_id, count(*) AS n FROM small_feed GROUP BY 1) a
JOIN (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT * FROM small_feed) GROUP BY 1) b USING (snapshot_id)
