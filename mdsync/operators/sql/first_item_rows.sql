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
)
SELECT snapshot_id, IdItem, _ord, Description, BaseUnit, Warehouse, Price, PriceGroup FROM first
