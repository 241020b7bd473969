-- uses: item_dataset
SELECT month,
    count(*) AS items,
    count(DISTINCT order_id) AS orders,
    count(*) FILTER (payment_value IS NULL) AS unpaid_items,
    sum(payment_value)::DECIMAL(18, 2) AS revenue
FROM item_dataset
GROUP BY month
