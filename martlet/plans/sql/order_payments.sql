-- uses: typed_payments
SELECT order_id,
    count(*) AS payment_rows,
    max(payment_sequential) AS payment_sequential,
    first(payment_type ORDER BY row_pos) FILTER (payment_type IS NOT NULL) AS payment_type,
    max(payment_installments) AS payment_installments,
    coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS payment_value
FROM typed_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
