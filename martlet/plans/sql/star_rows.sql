-- uses: dim_customers, dim_sellers, dim_products, dim_orders_context, fact_order_items
SELECT 'dim_customers' AS table_name, [customer_id] AS key, t::VARCHAR AS content
FROM dim_customers AS t
UNION ALL SELECT 'dim_sellers', [seller_id], t::VARCHAR FROM dim_sellers AS t
UNION ALL SELECT 'dim_products', [product_id], t::VARCHAR FROM dim_products AS t
UNION ALL SELECT 'dim_orders_context', [order_id], t::VARCHAR FROM dim_orders_context AS t
UNION ALL SELECT 'fact_order_items', [order_id, order_item_id::VARCHAR], t::VARCHAR
FROM fact_order_items AS t
