-- uses: star_growth, bad_values
-- uses: typed_customers, typed_sellers, typed_products, typed_order_items, typed_payments
WITH checked (star_table, table_name, row_pos, business_id) AS (
    SELECT 'dim_customers', 'raw_customers', row_pos, customer_id FROM typed_customers
    UNION ALL SELECT 'dim_sellers', 'raw_sellers', row_pos, seller_id FROM typed_sellers
    UNION ALL SELECT 'dim_products', 'raw_products', row_pos, product_id FROM typed_products
    UNION ALL SELECT 'fact_order_items', 'raw_order_items', row_pos, order_id FROM typed_order_items
    UNION ALL SELECT 'fact_order_items', 'raw_payments', row_pos, order_id FROM typed_payments
), unfit AS (
    SELECT star_table
    FROM checked JOIN bad_values USING (table_name, row_pos)
    WHERE reason = 'unfit_integer' AND business_id IS NOT NULL
), outcome AS (
    SELECT *,
        (SELECT count(*) FROM unfit WHERE star_table = table_name) AS unfit_values,
        NOT EXISTS (FROM unfit) AS committed
    FROM star_growth
)
SELECT table_name, unfit_values, committed, early_rows AS rows_before,
    if(committed, all_rows, early_rows) AS rows_after
FROM outcome
