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
per AS (
  SELECT snapshot_id, IdItem, arg_max(TRY_CAST(regexp_extract(MulCant, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), _ord) AS last_m,
         arg_max(TRY_CAST(regexp_extract(MulCant, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)), _ord) FILTER (WHERE TRY_CAST(regexp_extract(MulCant, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) > 1) AS last_big,
         bool_or(true) AS seen
  FROM rows WHERE IdItem <> '' AND snapshot_id IN (SELECT snapshot_id FROM a_runs) GROUP BY ALL
),
lastrow AS (
  SELECT snapshot_id, IdItem, TRY_CAST(regexp_extract(MulCant, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS last_m FROM rows
  WHERE IdItem <> '' AND snapshot_id IN (SELECT snapshot_id FROM a_runs)
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, IdItem ORDER BY _ord DESC) = 1
)
SELECT p.snapshot_id, p.IdItem || ':INQT' AS name, p.IdItem AS parent,
       CASE WHEN c.name IS NOT NULL THEN l.last_m ELSE p.last_big END AS conversion_factor,
       CASE WHEN c.name IS NOT NULL THEN 'update' ELSE 'insert' END AS action
FROM per p JOIN lastrow l USING (snapshot_id, IdItem)
LEFT JOIN (SELECT DISTINCT name FROM item_child WHERE parentfield = 'uoms') c ON c.name = p.IdItem || ':INQT'
WHERE (CASE WHEN c.name IS NOT NULL THEN l.last_m ELSE p.last_big END) IS NOT NULL
