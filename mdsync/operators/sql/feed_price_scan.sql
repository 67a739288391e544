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
)
SELECT DISTINCT k.snapshot_id, p.name, p.item_code, p.price_list, p.price_list_rate
FROM (SELECT DISTINCT snapshot_id, setup_name, IdItem FROM rows WHERE IdItem <> '') k
JOIN lists l ON l.setup_name = k.setup_name
JOIN item_price p ON p.item_code = k.IdItem AND p.price_list = l.price_list
