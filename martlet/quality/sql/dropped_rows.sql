-- uses: source_cells
WITH key_columns (table_name, names) AS (
    VALUES ('raw_customers', ['customer_id']), ('raw_sellers', ['seller_id']),
        ('raw_products', ['product_id']), ('raw_orders', ['order_id']),
        ('raw_order_items', ['order_id', 'order_item_id'])
), row_keys AS (
    SELECT table_name, row_pos, list(value ORDER BY column_name) AS key,
        bool_and(value IS NOT NULL) AS has_key
    FROM source_cells JOIN key_columns USING (table_name)
    WHERE list_contains(names, column_name)
    GROUP BY ALL
), dropped AS (
    SELECT table_name, row_pos,
        if(has_key, min(row_pos) OVER (PARTITION BY table_name, key), NULL) AS kept_row_pos
    FROM row_keys
    QUALIFY row_pos IS DISTINCT FROM kept_row_pos
), compared AS (
    SELECT dropped.table_name, dropped.row_pos, kept_row_pos,
        string_agg(kept.column_name, ',' ORDER BY kept.column_name)
            FILTER (own.value IS DISTINCT FROM kept.value) AS changed_columns
    FROM dropped
    JOIN source_cells AS own USING (table_name, row_pos)
    LEFT JOIN source_cells AS kept ON kept.table_name = own.table_name
        AND kept.row_pos = kept_row_pos AND kept.column_name = own.column_name
    GROUP BY ALL
)
SELECT table_name, row_pos,
    CASE
        WHEN kept_row_pos IS NULL THEN 'missing_key'
        WHEN changed_columns IS NULL THEN 'exact_repeat'
        ELSE 'conflicting_repeat'
    END AS reason,
    kept_row_pos, changed_columns
FROM compared
