WITH g AS (SELECT name AS code, min(title) AS title FROM master_row WHERE doctype = 'level_group' GROUP BY 1),
l AS (SELECT parent_name AS code, min(detail) AS idlevel FROM master_row WHERE doctype = 'level' GROUP BY 1),
k AS (SELECT item_class AS code, replace(string_agg(DISTINCT sku, ' ' ORDER BY sku), ',', ' ') AS class
      FROM item_master WHERE item_class IS NOT NULL GROUP BY 1)
SELECT g.code, g.title, l.idlevel, k.class
FROM g JOIN l USING (code) JOIN k USING (code)
WHERE g.code NOT IN (SELECT parent_name FROM master_row WHERE doctype = 'class_sync' AND parent_name IS NOT NULL)
