WITH fed AS (
    SELECT DISTINCT f.snapshot_id, f._ord, f.setup_name, coalesce(f.IdItem, '') AS IdItem, f.landed_at
    FROM item_feed f JOIN sync_setup s ON s.setup_name = f.setup_name AND s.is_active
), placed AS (
    SELECT *, min(landed_at) OVER (PARTITION BY snapshot_id) + INTERVAL 24 HOUR AS applied_at,
           min(_ord) OVER (PARTITION BY snapshot_id, IdItem) AS first_ord
    FROM fed
)
SELECT snapshot_id, _ord, setup_name, IdItem, landed_at, applied_at,
       (epoch_us(landed_at) - epoch_us(applied_at)) // 1000000 AS delay_seconds,
       IdItem <> '' AND _ord = first_ord AS wins
FROM placed WHERE landed_at > applied_at
