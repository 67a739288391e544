WITH st AS (SELECT * FROM master_row WHERE doctype = 'shipping_type'),
ws AS (SELECT * FROM master_row WHERE doctype = 'weekly_schedule')
SELECT DISTINCT * FROM (
  SELECT 'shipping_type_unique' AS rule, name AS key FROM st GROUP BY name HAVING count(*) > 1
  UNION ALL SELECT 'shipping_type_required', name FROM st WHERE detail IS NULL OR detail = ''
  UNION ALL SELECT 'schedule_day', name FROM ws
            WHERE title IS NULL OR title NOT IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')
  UNION ALL SELECT 'schedule_parent', name FROM ws WHERE parent_name IS NULL OR parent_name NOT IN (SELECT name FROM st)
  UNION ALL SELECT 'shipping_link', c.name || ':' || c.m FROM (SELECT name, unnest(shipping_methods) AS m FROM customer_master) c
            WHERE c.m NOT IN (SELECT name FROM st)
)
