-- uses: fact_changes, typed_customers, typed_sellers, typed_products, typed_orders
-- uses: typed_category_names
WITH customers AS (
    SELECT DISTINCT ON (customer_id) 'dim_customers' AS table_name, * FROM typed_customers
    WHERE customer_id IS NOT NULL
    ORDER BY customer_id, extract_date >= '2023-07-01', row_pos
), sellers AS (
    SELECT DISTINCT ON (seller_id) 'dim_sellers' AS table_name, * FROM typed_sellers
    WHERE seller_id IS NOT NULL
    ORDER BY seller_id, extract_date >= '2023-07-01', row_pos
), products AS (
    SELECT DISTINCT ON (product_id) 'dim_products' AS table_name,
        p.* REPLACE (n.product_category_name_english AS product_category_name)
    FROM typed_products AS p
    LEFT JOIN typed_category_names AS n ON p.product_category_name = n.product_category_name
        AND (n.extract_date < '2023-07-01' OR p.extract_date >= '2023-07-01')
    WHERE product_id IS NOT NULL
    ORDER BY product_id, p.extract_date >= '2023-07-01', p.row_pos, n.row_pos
), exports AS (
    SELECT DISTINCT ON (order_id) 'dim_orders_context' AS table_name, * EXCLUDE (customer_id)
    FROM typed_orders
    WHERE order_id IS NOT NULL
    ORDER BY order_id, extract_date >= '2023-07-01', row_pos
), stacked AS (
    SELECT 'fact_order_items' AS table_name, * FROM fact_changes
    UNION ALL BY NAME FROM customers
    UNION ALL BY NAME FROM sellers
    UNION ALL BY NAME FROM products
    UNION ALL BY NAME FROM exports
)
SELECT * EXCLUDE (row_pos, extract_date, change_type),
    coalesce(change_type, if(extract_date < '2023-07-01', 'unchanged', 'inserted')) AS change_type
FROM stacked
