"""The columns that identify one result row of each job."""

S, N = "snapshot_id", "name"
KEYS = {
    "typed_item_feed": [S, "_ord"], "typed_stock_feed": [S, "_ord"],
    "item_feed_late_rows": [S, "_ord"],
    "first_item_rows": [S, "IdItem"], "last_item_rows": [S, "IdItem"],
    "feed_key_stats": ["feed", S], "redelivered_rows": ["feed", S],
    "item_key_classes": [S, "IdItem"], "item_feed_rejects": [S, "_ord", "reason"],
    "ensure_price_lists": ["setup_name", "price_list"], "price_inserts": [S, N],
    "price_updates": [S, N], "price_changes": [S, "item_code", "price_list"],
    "feed_price_scan": [S, N], "apply_updates": [S, N], "append_rows": [S, N],
    "new_uoms": [S, N], "new_item_groups": [S, N], "new_items": [S, N],
    "uom_conversions": [S, N], "item_attributes": [S, N], "zero_price_rule": [S],
    "new_warehouses": [S, N], "item_defaults": [S, N], "refresh_descriptions": [S, N],
    "refresh_conversions": [S, N], "assign_price_groups": [S, N], "attribute_codes": [N],
    "rename_attributes": [N], "new_customer_groups": [S, N], "screen_customers": [S, "_ord"],
    "new_customers": [S, N], "customer_addresses": [S, N], "customer_contacts": [S, N],
    "contact_emails": [S, N], "customer_links": [S, N], "customer_sync_rejects": [S, "_ord"],
    "effective_price_list": [N], "setup_scope": ["setup_name", "store_id"],
    "decode_small_feed": [S, "envelope", "_ord"], "config_options": [S, "kind", "_ord"],
    "sync_stores": [S, "store_id"], "constraint_violations": ["rule", "key"],
    "scope_levels": [S, "_ord"], "upsert_levels": [S, "idlevel", "group_type"],
    "new_level_groups": [S, N], "class_rollup": ["code"],
    "level_name_collisions": ["idlevel", "group_type"], "new_carriers": [S, N],
    "merge_weekly_schedule": [S, "shipment_method", "day"], "validate_shipping": [S, "_ord"],
    "replace_shipping": [S, "customer", "idx"], "customer_shipping_after_sync": [S, N],
    "stock_on_hand": [S, N], "order_line_stock": [S, N],
    "allocate_stock": [S, N], "price_order_lines": [N],
    "store_stock_totals": [S, "warehouse", "item"], "order_line_status": [N],
    "sync_items": [S], "sync_items_company": [S], "sync_run_log": [S], "refresh_catalog": [S],
    "sync_customers": [S], "sync_levels": [S], "sync_carriers": [S], "sync_shipping": [S],
    "sync_master_config": [S], "incremental_item_sync": [N],
    "declared_rule_violations": ["kind", "table_name", "column_name", N, "value"],
    "item_snapshot_diff": [S, "IdItem"], "price_history": [N, "version"], "nightly_master_sync": ["table_name", N],
    "sync_item_responses": [N], "sync_customer_responses": [N],
    "sync_customers_company": ["company"], "publish_catalog": [N], "incremental_stock": ["warehouse", "item"],
}


def duplicate_keys(df, name: str) -> int:
    from pyspark.sql import functions as F
    keys = KEYS[name]
    return df.groupBy(*keys).count().where(F.col("count") > 1).count()
