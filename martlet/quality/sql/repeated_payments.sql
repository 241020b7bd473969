-- uses: typed_payments, order_payments
WITH once AS (
    SELECT order_id, count(*) AS payments, coalesce(sum(payment_value), 0) AS paid
    FROM (SELECT DISTINCT * EXCLUDE (row_pos, extract_date) FROM typed_payments)
    GROUP BY order_id
)
SELECT order_id, payment_rows, payment_rows - payments AS surplus_rows, payment_value,
    (payment_value - paid)::DECIMAL(18, 2) AS surplus_value
FROM order_payments JOIN once USING (order_id)
WHERE payment_rows > payments
