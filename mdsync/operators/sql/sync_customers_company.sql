WITH feed AS (
  SELECT DISTINCT s.company, c.snapshot_id, c._ord, coalesce(c.CustomerNumber, '') AS number,
         coalesce(c.CustomerName, '') AS customer, coalesce(c.CustomerClass, '') AS class
  FROM customer_feed c JOIN sync_setup s ON s.setup_name = c.setup_name AND s.dialect = 'B'
),
open_rows AS (
  SELECT *, min(CASE WHEN customer <> '' THEN snapshot_id END) OVER (PARTITION BY number) AS added_by
  FROM feed WHERE number <> '' AND number NOT IN (SELECT name FROM customer_master)
  QUALIFY added_by IS NULL OR snapshot_id <= added_by
),
per_run AS (
  SELECT company, snapshot_id, count(*) AS total, count(*) - count(DISTINCT number) AS repeats,
         max(CASE WHEN number = '' THEN 1 ELSE 0 END) AS blank_number
  FROM feed GROUP BY ALL
),
stats AS (
  SELECT company, sum(total) AS total, sum(repeats) AS repeats, sum(blank_number) AS blank_numbers FROM per_run GROUP BY company
),
numbers AS (
  SELECT company, count(DISTINCT (snapshot_id, number)) AS new_numbers,
         count(DISTINCT number) FILTER (WHERE snapshot_id = added_by) AS added,
         count(*) FILTER (WHERE customer = '') AS unnamed
  FROM open_rows GROUP BY company
),
first_groups AS (
  SELECT class, min_by(company, snapshot_id) AS company FROM feed
  WHERE class <> '' AND class NOT IN (SELECT name FROM master_row WHERE doctype = 'customer_group') GROUP BY class
),
groups AS (SELECT company, count(*) AS added FROM first_groups GROUP BY company)
SELECT c.company, s.total IS NOT NULL AS is_sync, CAST(coalesce(s.total, 0) AS BIGINT) AS customer_total,
       CAST(coalesce(n.new_numbers, 0) AS BIGINT) AS customer_new, CAST(coalesce(n.added, 0) AS BIGINT) AS customer_add,
       CAST(coalesce(s.repeats, 0) AS BIGINT) AS customer_repeat,
       CAST(coalesce(n.unnamed, 0) + coalesce(s.blank_numbers, 0) AS BIGINT) AS customer_invalid,
       CAST(coalesce(g.added, 0) AS BIGINT) AS customer_group_add
FROM (SELECT DISTINCT company FROM sync_setup WHERE dialect = 'B') c
LEFT JOIN stats s USING (company) LEFT JOIN numbers n USING (company) LEFT JOIN groups g USING (company)
