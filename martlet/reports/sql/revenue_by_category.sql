-- uses: fact_order_items, dim_products
SELECT product_category_name, sum(payment_value)::DECIMAL(18, 2) AS revenue
FROM fact_order_items JOIN dim_products USING (product_id)
GROUP BY ALL
