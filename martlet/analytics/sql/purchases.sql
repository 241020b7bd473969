-- uses: order_dataset
SELECT customer_unique_id, order_purchase_timestamp::DATE AS day, coalesce(payment_value, 0) AS paid
FROM order_dataset
WHERE order_purchase_timestamp IS NOT NULL
