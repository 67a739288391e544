WITH runs AS (SELECT DISTINCT snapshot_id FROM small_feed WHERE envelope = 'Levels'),
up AS (WITH lv AS (
  SELECT snapshot_id, _ord, coalesce(jbody->>'IdLevel', '') AS "IdLevel", coalesce(jbody->>'Group', '') AS "Group", coalesce(jbody->>'Level', '') AS "Level", coalesce(jbody->>'Currency', '') AS "Currency", coalesce(jbody->>'DiscountPercentage', '') AS "DiscountPercentage"
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM (SELECT DISTINCT * FROM small_feed))
  WHERE envelope = 'Levels' AND json_type(jbody) = 'OBJECT'
),
scoped AS (
  SELECT snapshot_id, _ord, IdLevel, "Group", Level, Currency, TRY_CAST(regexp_extract(DiscountPercentage, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS DiscountPercentage
  FROM lv WHERE IdLevel IN (SELECT name FROM master_row WHERE doctype = 'customer_group' AND flag)
),
pairs AS (
  SELECT snapshot_id, IdLevel, "Group", arg_min(Level, _ord) AS first_level, arg_max(Currency, _ord) AS currency,
         arg_max(DiscountPercentage, _ord) AS discountpercentage
  FROM scoped WHERE DiscountPercentage IS NOT NULL GROUP BY ALL
),
stored AS (
  SELECT detail AS IdLevel, parent_name AS "Group", min(name) AS sname, min(title) AS slevel
  FROM master_row WHERE doctype = 'level' GROUP BY ALL
)
SELECT p.snapshot_id, coalesce(s.sname, p.IdLevel || p."Group") AS name, p.IdLevel AS idlevel, p."Group" AS group_type,
       CASE WHEN s.sname IS NOT NULL THEN s.slevel ELSE p.first_level END AS level, p.currency, p.discountpercentage,
       CASE WHEN s.sname IS NOT NULL THEN 'update' ELSE 'insert' END AS action
FROM pairs p LEFT JOIN stored s ON s.IdLevel = p.IdLevel AND s."Group" = p."Group"),
sc AS (WITH lv AS (
  SELECT snapshot_id, _ord, coalesce(jbody->>'IdLevel', '') AS "IdLevel", coalesce(jbody->>'Group', '') AS "Group", coalesce(jbody->>'Level', '') AS "Level", coalesce(jbody->>'Currency', '') AS "Currency", coalesce(jbody->>'DiscountPercentage', '') AS "DiscountPercentage"
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM (SELECT DISTINCT * FROM small_feed))
  WHERE envelope = 'Levels' AND json_type(jbody) = 'OBJECT'
),
scoped AS (
  SELECT snapshot_id, _ord, IdLevel, "Group", Level, Currency, TRY_CAST(regexp_extract(DiscountPercentage, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS DiscountPercentage
  FROM lv WHERE IdLevel IN (SELECT name FROM master_row WHERE doctype = 'customer_group' AND flag)
)
SELECT * FROM scoped),
stored AS (SELECT DISTINCT detail AS IdLevel, parent_name AS g FROM master_row WHERE doctype = 'level')
SELECT r.snapshot_id,
  CAST((SELECT count(*) FROM sc WHERE sc.snapshot_id = r.snapshot_id) AS BIGINT) AS total,
  CAST((SELECT count(*) FROM up WHERE up.snapshot_id = r.snapshot_id AND action = 'insert') AS BIGINT) AS count_created,
  CAST((SELECT count(*) FROM up WHERE up.snapshot_id = r.snapshot_id AND action = 'update') AS BIGINT) AS count_updated,
  CAST((SELECT count(*) FROM sc JOIN stored s ON s.IdLevel = sc.IdLevel AND s.g = sc."Group"
        WHERE sc.snapshot_id = r.snapshot_id AND sc.DiscountPercentage IS NOT NULL) AS BIGINT) AS count_updated_rows,
  CAST(coalesce((SELECT count(*) FROM (WITH lv AS (
  SELECT snapshot_id, _ord, coalesce(jbody->>'IdLevel', '') AS "IdLevel", coalesce(jbody->>'Group', '') AS "Group", coalesce(jbody->>'Level', '') AS "Level", coalesce(jbody->>'Currency', '') AS "Currency", coalesce(jbody->>'DiscountPercentage', '') AS "DiscountPercentage"
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM (SELECT DISTINCT * FROM small_feed))
  WHERE envelope = 'Levels' AND json_type(jbody) = 'OBJECT'
),
scoped AS (
  SELECT snapshot_id, _ord, IdLevel, "Group", Level, Currency, TRY_CAST(regexp_extract(DiscountPercentage, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(21,9)) AS DiscountPercentage
  FROM lv WHERE IdLevel IN (SELECT name FROM master_row WHERE doctype = 'customer_group' AND flag)
)
SELECT DISTINCT snapshot_id, "Group" AS name, CAST(NULL AS VARCHAR) AS title FROM scoped
WHERE "Group" NOT IN (SELECT name FROM master_row WHERE doctype = 'level_group')) n WHERE n.snapshot_id = r.snapshot_id), 0) AS BIGINT) AS count_group_created
FROM runs r
