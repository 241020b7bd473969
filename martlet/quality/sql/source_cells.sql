-- uses: typed_customers, typed_sellers, typed_products, typed_category_names, typed_orders
-- uses: typed_order_items, typed_payments, typed_reviews
WITH raw_rows AS (
    SELECT 'raw_customers' AS table_name, row_pos, to_json(t) AS fields FROM raw_customers AS t
    UNION ALL SELECT 'raw_sellers', row_pos, to_json(t) FROM raw_sellers AS t
    UNION ALL SELECT 'raw_products', row_pos, to_json(t) FROM raw_products AS t
    UNION ALL SELECT 'raw_category_names', row_pos, to_json(t) FROM raw_category_names AS t
    UNION ALL SELECT 'raw_orders', row_pos, to_json(t) FROM raw_orders AS t
    UNION ALL SELECT 'raw_order_items', row_pos, to_json(t) FROM raw_order_items AS t
    UNION ALL SELECT 'raw_payments', row_pos, to_json(t) FROM raw_payments AS t
    UNION ALL SELECT 'raw_reviews', row_pos, to_json(t) FROM raw_reviews AS t
), read_rows AS (
    SELECT 'raw_customers' AS table_name, row_pos, to_json(t) AS typed FROM typed_customers AS t
    UNION ALL SELECT 'raw_sellers', row_pos, to_json(t) FROM typed_sellers AS t
    UNION ALL SELECT 'raw_products', row_pos, to_json(t) FROM typed_products AS t
    UNION ALL SELECT 'raw_category_names', row_pos, to_json(t) FROM typed_category_names AS t
    UNION ALL SELECT 'raw_orders', row_pos, to_json(t) FROM typed_orders AS t
    UNION ALL SELECT 'raw_order_items', row_pos, to_json(t) FROM typed_order_items AS t
    UNION ALL SELECT 'raw_payments', row_pos, to_json(t) FROM typed_payments AS t
    UNION ALL SELECT 'raw_reviews', row_pos, to_json(t) FROM typed_reviews AS t
), cells AS (
    SELECT *, unnest(json_keys(fields)) AS column_name
    FROM raw_rows JOIN read_rows USING (table_name, row_pos)
)
SELECT table_name, row_pos, column_name,
    fields ->> column_name AS raw_value,
    typed ->> column_name AS value,
    raw_value IN $missing_tokens AS is_token
FROM cells
WHERE column_name NOT IN ('row_pos', 'extract_date')
