-- uses: order_dataset
SELECT count(DISTINCT customer_id) AS total_customers FROM order_dataset
