-- uses: item_dataset
SELECT order_id, customer_id, customer_unique_id, customer_state, order_status,
    order_purchase_timestamp,
    count(*) AS items,
    count(DISTINCT seller_id) AS sellers,
    sum(price)::DECIMAL(18, 2) AS price_total,
    sum(freight_value)::DECIMAL(18, 2) AS freight_total,
    payment_type, payment_value, review_score
FROM item_dataset
GROUP BY ALL
