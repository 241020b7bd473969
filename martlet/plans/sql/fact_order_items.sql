-- uses: typed_order_items, first_orders, order_payments, order_reviews
SELECT order_id, order_item_id, product_id, seller_id, customer_id, shipping_limit_date, price,
    freight_value, payment_sequential, payment_type, payment_installments, payment_value,
    review_score
FROM typed_order_items AS items
LEFT JOIN first_orders USING (order_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN order_reviews USING (order_id)
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY items.row_pos) = 1
