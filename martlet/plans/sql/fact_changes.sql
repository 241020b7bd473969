-- uses: fact_order_items, early_fact_order_items
SELECT later.*,
    CASE
        WHEN early.order_id IS NULL THEN 'inserted'
        WHEN early IS NOT DISTINCT FROM later THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM fact_order_items AS later
LEFT JOIN early_fact_order_items AS early
    ON early.order_id = later.order_id AND early.order_item_id = later.order_item_id
