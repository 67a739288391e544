SELECT snapshot_id, name, TIMESTAMPTZ '2026-02-10 00:00:00+00' AS creation,
       TIMESTAMPTZ '2026-02-10 00:00:00+00' AS modified, 'Administrator' AS owner,
       'Administrator' AS modified_by
FROM (WITH rows AS (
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
FROM new_rows)
