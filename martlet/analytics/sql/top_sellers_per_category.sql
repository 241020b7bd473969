-- uses: fact_order_items, dim_products
WITH sellers AS (
    SELECT product_category_name, seller_id, sum(payment_value)::DECIMAL(18, 2) AS revenue
    FROM fact_order_items JOIN dim_products USING (product_id)
    WHERE seller_id IS NOT NULL AND payment_value IS NOT NULL
    GROUP BY ALL
)
SELECT product_category_name,
    (row_number() OVER (category ORDER BY revenue DESC, seller_id))::INTEGER AS position,
    seller_id, revenue, revenue / nullif(sum(revenue) OVER category, 0) AS category_share
FROM sellers
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY position <= 10
