WITH runs AS (
  SELECT setup_name, snapshot_id, lag(snapshot_id) OVER (PARTITION BY setup_name ORDER BY snapshot_id) AS previous_id
  FROM (SELECT DISTINCT setup_name, snapshot_id FROM item_feed)
),
rows AS (
  SELECT snapshot_id, IdItem,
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
  FROM item_feed WHERE IdItem <> ''
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, IdItem ORDER BY _ord) = 1
),
later AS (SELECT r.*, s.previous_id, s.setup_name FROM rows r JOIN runs s USING (snapshot_id) WHERE s.previous_id IS NOT NULL),
earlier AS (SELECT r.*, s.snapshot_id AS next_id, s.setup_name FROM rows r JOIN runs s ON s.previous_id = r.snapshot_id),
pairs AS (
  SELECT coalesce(a.snapshot_id, b.next_id) AS snapshot_id, coalesce(a.previous_id, b.snapshot_id) AS previous_id,
    coalesce(a.setup_name, b.setup_name) AS setup_name, coalesce(a.IdItem, b.IdItem) AS IdItem,
    CASE WHEN b.IdItem IS NULL THEN 'added' WHEN a.IdItem IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([
      CASE WHEN a.Description <> b.Description THEN 'Description' END,
      CASE WHEN a.BaseUnit <> b.BaseUnit THEN 'BaseUnit' END,
      CASE WHEN a.Warehouse <> b.Warehouse THEN 'Warehouse' END,
      CASE WHEN a.MulCant <> b.MulCant AND coalesce(TRY_CAST(regexp_extract(a.MulCant, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) <> TRY_CAST(regexp_extract(b.MulCant, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), true) THEN 'MulCant' END,
      CASE WHEN a.Price <> b.Price AND coalesce(TRY_CAST(regexp_extract(a.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) <> TRY_CAST(regexp_extract(b.Price, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), true) THEN 'Price' END,
      CASE WHEN a.PriceUSD <> b.PriceUSD AND coalesce(TRY_CAST(regexp_extract(a.PriceUSD, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) <> TRY_CAST(regexp_extract(b.PriceUSD, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), true) THEN 'PriceUSD' END,
      CASE WHEN a.PriceEU <> b.PriceEU AND coalesce(TRY_CAST(regexp_extract(a.PriceEU, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) <> TRY_CAST(regexp_extract(b.PriceEU, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), true) THEN 'PriceEU' END,
      CASE WHEN a.Sku <> b.Sku THEN 'Sku' END,
      CASE WHEN a.Class <> b.Class THEN 'Class' END,
      CASE WHEN a.PriceGroup <> b.PriceGroup THEN 'PriceGroup' END,
      CASE WHEN a.FullDescription <> b.FullDescription THEN 'FullDescription' END,
      CASE WHEN a.ShortDescription <> b.ShortDescription THEN 'ShortDescription' END,
      CASE WHEN a.Categoria <> b.Categoria THEN 'Categoria' END,
      CASE WHEN a.DescCat <> b.DescCat THEN 'DescCat' END,
      CASE WHEN a.SubCategoria <> b.SubCategoria THEN 'SubCategoria' END,
      CASE WHEN a.DescSubCat <> b.DescSubCat THEN 'DescSubCat' END,
      CASE WHEN a.Clase <> b.Clase THEN 'Clase' END
    ], lambda x: x IS NOT NULL) AS changed_fields
  FROM later a FULL JOIN earlier b ON b.next_id = a.snapshot_id AND b.IdItem = a.IdItem
)
SELECT * FROM pairs WHERE change <> 'changed' OR len(changed_fields) > 0
