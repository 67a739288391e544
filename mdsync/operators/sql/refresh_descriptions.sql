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
a_runs AS (
  SELECT r.snapshot_id FROM rows r JOIN sync_setup s ON s.setup_name = r.setup_name
  QUALIFY row_number() OVER (PARTITION BY r.snapshot_id ORDER BY r._ord) = 1 AND s.dialect = 'A'
)
SELECT l.snapshot_id, l.IdItem AS name, l.FullDescription AS full_description,
       l.ShortDescription AS short_description,
       (l.FullDescription IS DISTINCT FROM m.full_description OR l.ShortDescription IS DISTINCT FROM m.short_description) AS changed
FROM (SELECT * FROM rows WHERE IdItem <> '' AND snapshot_id IN (SELECT snapshot_id FROM a_runs)
      QUALIFY row_number() OVER (PARTITION BY snapshot_id, IdItem ORDER BY _ord DESC) = 1) l
JOIN item_master m ON m.name = l.IdItem
