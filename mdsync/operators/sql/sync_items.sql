WITH runs AS (
  SELECT r.snapshot_id, r.setup_name, s.dialect
  FROM item_feed r JOIN sync_setup s ON s.setup_name = r.setup_name
  QUALIFY row_number() OVER (PARTITION BY r.snapshot_id ORDER BY r._ord) = 1
),
stats AS (
  SELECT snapshot_id, count(*) AS n, count(*) - count(DISTINCT coalesce(IdItem, '')) AS rep,
         bool_or(coalesce(IdItem, '') <> '') AS is_sync
  FROM (SELECT DISTINCT * FROM item_feed) GROUP BY 1
),
lists AS (SELECT setup_name, count(*) FILTER (WHERE created) AS created FROM (WITH wanted AS (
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
SELECT setup_name, price_list, currency, created FROM lists) GROUP BY 1)
SELECT u.snapshot_id, u.setup_name, st.is_sync, st.n AS count_items, CAST(CASE WHEN st.is_sync THEN coalesce(st.rep, 0) ELSE 0 END AS BIGINT) AS item_duplicate,
       CAST(CASE WHEN st.is_sync THEN coalesce(a.item_add, 0) ELSE 0 END AS BIGINT) AS item_add, CAST(CASE WHEN st.is_sync THEN coalesce(pi.item_price_add, 0) ELSE 0 END AS BIGINT) AS item_price_add,
       CAST(CASE WHEN st.is_sync THEN coalesce(pu.item_price_update, 0) ELSE 0 END AS BIGINT) AS item_price_update, CAST(CASE WHEN st.is_sync THEN coalesce(l.created, 0) ELSE 0 END AS INTEGER) AS is_price_list_new
FROM runs u JOIN stats st USING (snapshot_id)
LEFT JOIN lists l ON l.setup_name = u.setup_name
LEFT JOIN (SELECT snapshot_id, count(*) AS item_add FROM (WITH rows AS (
  SELECT DISTINCT snapshot_id, setup_name, _ord,
    coalesce(IdItem, '') AS IdItem,
    coalesce(Description, '') AS Description,
    coalesce(BaseUnit, '') AS BaseUnit,
    coalesce(Warehouse, '') AS Warehouse,
    coalesce(MulCant, '') AS MulCant,
    coalesce(Price, '') AS Price,
    coalesce(PriceUSD, '') AS PriceUSD,
    coalesce(PriceEU, '') AS PriceEU,
    coalesce(Sku, '') AS Sku,
    coalesce(Class, '') AS Class,
    coalesce(PriceGroup, '') AS PriceGroup,
    coalesce(FullDescription, '') AS FullDescription,
    coalesce(ShortDescription, '') AS ShortDescription,
    coalesce(Categoria, '') AS Categoria,
    coalesce(DescCat, '') AS DescCat,
    coalesce(SubCategoria, '') AS SubCategoria,
    coalesce(DescSubCat, '') AS DescSubCat,
    coalesce(Clase, '') AS Clase
  FROM item_feed
),
runs AS (
  SELECT r.snapshot_id, r.setup_name, r.Clase AS head_clase, s.dialect, s.company,
         s.company_abbr AS abbr, s.price_level, s.default_currency,
         split_part(s.store_main, '|', 1) AS main_store
  FROM rows r JOIN sync_setup s ON s.setup_name = r.setup_name
  QUALIFY row_number() OVER (PARTITION BY r.snapshot_id ORDER BY r._ord) = 1
),
first AS (
  SELECT f.*, r.dialect, r.company, r.abbr, r.price_level, r.main_store
  FROM rows f JOIN runs r ON r.snapshot_id = f.snapshot_id
  WHERE f.IdItem <> ''
  QUALIFY row_number() OVER (PARTITION BY f.snapshot_id, f.IdItem ORDER BY f._ord) = 1
),
stored_uoms AS (
  SELECT upper(name) AS unit, min(name) AS stored_uom FROM master_row WHERE doctype = 'uom' GROUP BY 1
),
new_rows AS (
  SELECT f.*,
    CASE WHEN f.dialect = 'A' THEN CASE WHEN f.Warehouse <> '' THEN f.Warehouse ELSE 'Productos' END
         ELSE CASE WHEN f.Clase <> '' THEN f.Clase WHEN f.Warehouse <> '' THEN f.Warehouse ELSE 'Products' END
    END AS item_group,
    CASE WHEN f.BaseUnit = '' THEN 'INQT' ELSE coalesce(u.stored_uom, upper(f.BaseUnit)) END AS stock_uom
  FROM first f LEFT JOIN stored_uoms u ON u.unit = upper(f.BaseUnit)
  WHERE f.IdItem NOT IN (SELECT name FROM item_master)
)
SELECT snapshot_id, IdItem AS name, IdItem AS item_code, Description AS item_name, item_group, stock_uom,
       false AS is_stock_item, true AS disabled,
       CASE WHEN dialect = 'A' THEN Sku END AS sku, CASE WHEN dialect = 'A' THEN Class END AS item_class,
       CASE WHEN dialect = 'A' THEN PriceGroup END AS price_group,
       CASE WHEN dialect = 'A' THEN FullDescription END AS full_description,
       CASE WHEN dialect = 'A' THEN ShortDescription END AS short_description
FROM new_rows) WHERE TRUE GROUP BY 1) a USING (snapshot_id)
LEFT JOIN (SELECT snapshot_id, count(*) AS item_price_add FROM (WITH rows AS (
  SELECT DISTINCT snapshot_id, setup_name, _ord,
    coalesce(IdItem, '') AS IdItem,
    coalesce(Description, '') AS Description,
    coalesce(BaseUnit, '') AS BaseUnit,
    coalesce(Warehouse, '') AS Warehouse,
    coalesce(MulCant, '') AS MulCant,
    coalesce(Price, '') AS Price,
    coalesce(PriceUSD, '') AS PriceUSD,
    coalesce(PriceEU, '') AS PriceEU,
    coalesce(Sku, '') AS Sku,
    coalesce(Class, '') AS Class,
    coalesce(PriceGroup, '') AS PriceGroup,
    coalesce(FullDescription, '') AS FullDescription,
    coalesce(ShortDescription, '') AS ShortDescription,
    coalesce(Categoria, '') AS Categoria,
    coalesce(DescCat, '') AS DescCat,
    coalesce(SubCategoria, '') AS SubCategoria,
    coalesce(DescSubCat, '') AS DescSubCat,
    coalesce(Clase, '') AS Clase
  FROM item_feed
),
runs AS (
  SELECT r.snapshot_id, r.setup_name, r.Clase AS head_clase, s.dialect, s.company,
         s.company_abbr AS abbr, s.price_level, s.default_currency,
         split_part(s.store_main, '|', 1) AS main_store
  FROM rows r JOIN sync_setup s ON s.setup_name = r.setup_name
  QUALIFY row_number() OVER (PARTITION BY r.snapshot_id ORDER BY r._ord) = 1
),
first AS (
  SELECT f.*, r.dialect, r.company, r.abbr, r.price_level, r.main_store
  FROM rows f JOIN runs r ON r.snapshot_id = f.snapshot_id
  WHERE f.IdItem <> ''
  QUALIFY row_number() OVER (PARTITION BY f.snapshot_id, f.IdItem ORDER BY f._ord) = 1
),
wanted AS (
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
),
rates AS (
  SELECT f.snapshot_id, f.IdItem AS item_code, l.price_list, f.Description,
         CASE WHEN f.dialect = 'A' THEN
              CASE l.currency WHEN 'COP' THEN TRY_CAST(regexp_extract(f.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) WHEN 'USD' THEN TRY_CAST(regexp_extract(f.PriceUSD, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9))
                              WHEN 'EUR' THEN TRY_CAST(regexp_extract(f.PriceEU, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) END
              ELSE CASE WHEN TRY_CAST(regexp_extract(f.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) = 0 THEN CAST(1 AS DECIMAL(21,9)) ELSE TRY_CAST(regexp_extract(f.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) END
         END AS rate
  FROM first f JOIN lists l ON l.setup_name = f.setup_name
)
SELECT r.snapshot_id, r.item_code || ':' || r.price_list AS name, r.item_code, r.price_list,
       r.rate AS price_list_rate, r.Description AS item_name, r.Description AS item_description,
       DATE '2026-02-10' AS valid_from
FROM rates r
WHERE r.rate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM item_price p WHERE p.item_code = r.item_code AND p.price_list = r.price_list)) WHERE TRUE GROUP BY 1) pi USING (snapshot_id)
LEFT JOIN (SELECT snapshot_id, count(*) AS item_price_update FROM (WITH rows AS (
  SELECT DISTINCT snapshot_id, setup_name, _ord,
    coalesce(IdItem, '') AS IdItem,
    coalesce(Description, '') AS Description,
    coalesce(BaseUnit, '') AS BaseUnit,
    coalesce(Warehouse, '') AS Warehouse,
    coalesce(MulCant, '') AS MulCant,
    coalesce(Price, '') AS Price,
    coalesce(PriceUSD, '') AS PriceUSD,
    coalesce(PriceEU, '') AS PriceEU,
    coalesce(Sku, '') AS Sku,
    coalesce(Class, '') AS Class,
    coalesce(PriceGroup, '') AS PriceGroup,
    coalesce(FullDescription, '') AS FullDescription,
    coalesce(ShortDescription, '') AS ShortDescription,
    coalesce(Categoria, '') AS Categoria,
    coalesce(DescCat, '') AS DescCat,
    coalesce(SubCategoria, '') AS SubCategoria,
    coalesce(DescSubCat, '') AS DescSubCat,
    coalesce(Clase, '') AS Clase
  FROM item_feed
),
runs AS (
  SELECT r.snapshot_id, r.setup_name, r.Clase AS head_clase, s.dialect, s.company,
         s.company_abbr AS abbr, s.price_level, s.default_currency,
         split_part(s.store_main, '|', 1) AS main_store
  FROM rows r JOIN sync_setup s ON s.setup_name = r.setup_name
  QUALIFY row_number() OVER (PARTITION BY r.snapshot_id ORDER BY r._ord) = 1
),
first AS (
  SELECT f.*, r.dialect, r.company, r.abbr, r.price_level, r.main_store
  FROM rows f JOIN runs r ON r.snapshot_id = f.snapshot_id
  WHERE f.IdItem <> ''
  QUALIFY row_number() OVER (PARTITION BY f.snapshot_id, f.IdItem ORDER BY f._ord) = 1
),
wanted AS (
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
),
rates AS (
  SELECT f.snapshot_id, f.IdItem AS item_code, l.price_list, f.Description,
         CASE WHEN f.dialect = 'A' THEN
              CASE l.currency WHEN 'COP' THEN TRY_CAST(regexp_extract(f.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) WHEN 'USD' THEN TRY_CAST(regexp_extract(f.PriceUSD, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9))
                              WHEN 'EUR' THEN TRY_CAST(regexp_extract(f.PriceEU, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) END
              ELSE CASE WHEN TRY_CAST(regexp_extract(f.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) = 0 THEN CAST(1 AS DECIMAL(21,9)) ELSE TRY_CAST(regexp_extract(f.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) END
         END AS rate
  FROM first f JOIN lists l ON l.setup_name = f.setup_name
)
SELECT r.snapshot_id, p.name, p.item_code, p.price_list, p.price_list_rate AS old_rate, r.rate AS new_rate
FROM rates r JOIN item_price p ON p.item_code = r.item_code AND p.price_list = r.price_list
WHERE r.rate IS NOT NULL AND p.price_list_rate IS DISTINCT FROM r.rate) WHERE TRUE GROUP BY 1) pu USING (snapshot_id)
WHERE u.dialect = 'A'
