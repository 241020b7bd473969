-- uses: item_dataset
SELECT grouping(month, product_category_name, customer_state, payment_type)::INTEGER AS rolled_up,
    month, product_category_name, customer_state, payment_type,
    count(*) AS items,
    count(DISTINCT order_id) AS orders,
    sum(payment_value)::DECIMAL(18, 2) AS revenue
FROM item_dataset
GROUP BY CUBE (month, product_category_name, customer_state, payment_type)
HAVING count(*) > 0
