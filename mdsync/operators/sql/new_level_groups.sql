WITH lv AS (
  SELECT snapshot_id, _ord, coalesce(jbody->>'IdLevel', '') AS "IdLevel", coalesce(jbody->>'Group', '') AS "Group", coalesce(jbody->>'Level', '') AS "Level", coalesce(jbody->>'Currency', '') AS "Currency", coalesce(jbody->>'DiscountPercentage', '') AS "DiscountPercentage"
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM (SELECT DISTINCT * FROM small_feed))
  WHERE envelope = 'Levels' AND json_type(jbody) = 'OBJECT'
),
scoped AS (
  SELECT snapshot_id, _ord, IdLevel, "Group", Level, Currency, TRY_CAST(regexp_extract(DiscountPercentage, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS DiscountPercentage
  FROM lv WHERE IdLevel IN (SELECT name FROM master_row WHERE doctype = 'customer_group' AND flag)
)
SELECT DISTINCT snapshot_id, "Group" AS name, CAST(NULL AS VARCHAR) AS title FROM scoped
WHERE "Group" NOT IN (SELECT name FROM master_row WHERE doctype = 'level_group')
