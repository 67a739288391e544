WITH wanted AS (
  SELECT setup_name, dialect, price_level || suffix AS price_list, cur AS currency
  FROM sync_setup, (VALUES ('', 'COP'), (' USD', 'USD'), (' EUR', 'EUR')) v(suffix, cur)
  WHERE is_active AND dialect = 'A'
  UNION ALL
  SELECT setup_name, dialect, price_level || ' - ' || company_abbr, default_currency
  FROM sync_setup WHERE is_active AND dialect = 'B'
),
stored_lists AS (
  SELECT DISTINCT name, currency FROM master_row WHERE doctype = 'price_list'
),
lists AS (
  SELECT w.setup_name, w.dialect, w.price_list,
         CASE WHEN s.name IS NULL THEN w.currency ELSE s.currency END AS currency,
         s.name IS NULL AS created
  FROM wanted w LEFT JOIN stored_lists s ON s.name = w.price_list
)
SELECT setup_name, price_list, currency, created FROM lists
