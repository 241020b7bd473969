-- uses: order_dataset, dim_orders_context
SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
        AS delay_days,
    count(*) AS orders,
    avg(review_score) AS average_score,
    avg((review_score <= 2)::INTEGER) AS low_share
FROM order_dataset LEFT JOIN dim_orders_context USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY delay_days
