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
),
fs AS (SELECT snapshot_id, PriceGroup, min(_ord) AS first_seen FROM rows GROUP BY ALL)
SELECT c.snapshot_id, c.IdItem AS name, c.PriceGroup AS price_group, c.PriceGroup IS DISTINCT FROM m.price_group AS changed
FROM (SELECT DISTINCT r.snapshot_id, r.IdItem, r.PriceGroup, f.first_seen
      FROM rows r JOIN fs f USING (snapshot_id, PriceGroup)
      WHERE r.IdItem <> '' AND r.snapshot_id IN (SELECT snapshot_id FROM a_runs)
      QUALIFY row_number() OVER (PARTITION BY r.snapshot_id, r.IdItem ORDER BY f.first_seen DESC) = 1) c
JOIN item_master m ON m.name = c.IdItem
