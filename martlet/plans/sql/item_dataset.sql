-- uses: fact_order_items, dim_orders_context, dim_products, dim_sellers, dim_customers
SELECT order_id, order_item_id, date_trunc('month', shipping_limit_date)::TIMESTAMP AS month,
    order_status, order_purchase_timestamp, product_id, product_category_name, seller_id,
    seller_state, customer_id, customer_unique_id, customer_state, price, freight_value,
    payment_type, payment_value, review_score
FROM fact_order_items
LEFT JOIN dim_orders_context USING (order_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_sellers USING (seller_id)
LEFT JOIN dim_customers USING (customer_id)
