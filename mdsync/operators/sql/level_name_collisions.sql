WITH pairs AS (
  SELECT DISTINCT idlevel, group_type FROM (
    SELECT coalesce(body->>'IdLevel', '') AS idlevel, coalesce(body->>'Group', '') AS group_type
    FROM (SELECT envelope, CASE WHEN json_valid(body) THEN body END AS body FROM small_feed)
    WHERE envelope = 'Levels' AND json_type(body) = 'OBJECT'
    UNION ALL
    SELECT detail, parent_name FROM master_row WHERE doctype = 'level')
  WHERE idlevel IS NOT NULL AND group_type IS NOT NULL
)
SELECT idlevel || group_type AS name, idlevel, group_type FROM pairs
WHERE idlevel || group_type IN (SELECT idlevel || group_type FROM pairs GROUP BY 1 HAVING count(*) > 1)
