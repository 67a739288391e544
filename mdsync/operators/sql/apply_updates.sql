WITH rows AS (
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
),
upd AS (SELECT r.snapshot_id, p.name, p.item_code, p.price_list, p.price_list_rate AS old_rate, r.rate AS new_rate
FROM rates r JOIN item_price p ON p.item_code = r.item_code AND p.price_list = r.price_list
WHERE r.rate IS NOT NULL AND p.price_list_rate IS DISTINCT FROM r.rate
)
SELECT s.snapshot_id, p.name,
       CASE WHEN u.name IS NOT NULL THEN u.new_rate ELSE p.price_list_rate END AS price_list_rate,
       u.name IS NOT NULL AS updated,
       CASE WHEN u.name IS NOT NULL THEN TIMESTAMPTZ '2026-02-10 00:00:00+00' ELSE p.modified END AS modified
FROM (SELECT DISTINCT snapshot_id FROM item_feed) s
CROSS JOIN item_price p
LEFT JOIN upd u ON u.snapshot_id = s.snapshot_id AND u.name = p.name
