SELECT setup_name, store_id, bool_or(is_main) AS is_main, any_value(company) AS company, any_value(price_level) AS price_level
FROM (SELECT setup_name, split_part(store_main, '|', 1) AS store_id, true AS is_main, company, price_level
      FROM sync_setup WHERE is_active
      UNION ALL
      SELECT setup_name, unnest(store_secundary), false, company, price_level
      FROM sync_setup WHERE is_active AND dialect = 'B')
WHERE store_id IS NOT NULL AND store_id <> ''
GROUP BY setup_name, store_id
