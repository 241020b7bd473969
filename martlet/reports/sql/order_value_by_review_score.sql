-- uses: order_dataset
SELECT review_score, weighted_avg(payment_value, items) AS average_order_value
FROM order_dataset
GROUP BY ALL
