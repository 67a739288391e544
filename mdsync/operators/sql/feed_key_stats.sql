WITH i AS (SELECT DISTINCT * FROM item_feed), c AS (SELECT DISTINCT * FROM customer_feed)
SELECT 'item_feed' AS feed, snapshot_id, count(*) AS rows, count(DISTINCT coalesce(IdItem, '')) AS distinct_keys,
       count(*) - count(DISTINCT coalesce(IdItem, '')) AS count_repeat,
       CAST(max(CASE WHEN coalesce(IdItem, '') = '' THEN 1 ELSE 0 END) AS INTEGER) AS count_whitespace
FROM i GROUP BY snapshot_id
UNION ALL
SELECT 'customer_feed', snapshot_id, count(*), count(DISTINCT coalesce(CustomerNumber, '')),
       count(*) - count(DISTINCT coalesce(CustomerNumber, '')),
       CAST(max(CASE WHEN coalesce(CustomerNumber, '') = '' THEN 1 ELSE 0 END) AS INTEGER)
FROM c GROUP BY snapshot_id
