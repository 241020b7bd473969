-- uses: typed_customers, typed_sellers, typed_products, typed_orders, typed_payments
WITH labels (table_name, column_name, spelling) AS (
    SELECT 'raw_customers', 'customer_city', customer_city FROM typed_customers
    UNION ALL SELECT 'raw_customers', 'customer_state', customer_state FROM typed_customers
    UNION ALL SELECT 'raw_sellers', 'seller_city', seller_city FROM typed_sellers
    UNION ALL SELECT 'raw_sellers', 'seller_state', seller_state FROM typed_sellers
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name
    FROM typed_products
    UNION ALL SELECT 'raw_orders', 'order_status', order_status FROM typed_orders
    UNION ALL SELECT 'raw_payments', 'payment_type', payment_type FROM typed_payments
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first("rows") OVER alike AS usual_rows
FROM (SELECT *, count(*) AS "rows" FROM labels WHERE spelling IS NOT NULL GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(trim(spelling, ' ')) ORDER BY "rows" DESC, spelling
)
QUALIFY spelling != usual_spelling
