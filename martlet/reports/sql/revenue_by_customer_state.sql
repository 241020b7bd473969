-- uses: fact_order_items, dim_customers
SELECT customer_state, sum(payment_value)::DECIMAL(18, 2) AS revenue
FROM fact_order_items JOIN dim_customers USING (customer_id)
GROUP BY ALL
