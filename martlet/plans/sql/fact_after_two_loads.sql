-- uses: fact_order_items, early_fact_order_items
SELECT *, 1 AS loaded_in_run FROM early_fact_order_items
UNION ALL
SELECT *, 2 FROM fact_order_items ANTI JOIN early_fact_order_items USING (order_id, order_item_id)
