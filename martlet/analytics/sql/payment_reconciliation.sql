-- uses: fact_order_items, order_payments
WITH charges AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(18, 2) AS charged
    FROM fact_order_items
    GROUP BY order_id
)
SELECT order_id, charged, payment_value AS paid, (paid - charged)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN charged IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        ELSE ['underpaid', 'matched', 'overpaid'][2 + sign(difference)]
    END AS status
FROM charges FULL JOIN order_payments USING (order_id)
