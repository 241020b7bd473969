-- uses: order_dataset, total_revenue
WITH totals AS (
    SELECT count(payment_value) AS paid_orders, sum(payment_value)::DECIMAL(18, 2) AS order_revenue,
        (FROM total_revenue) AS item_revenue
    FROM order_dataset
)
SELECT *, (item_revenue - order_revenue)::DECIMAL(18, 2) AS overstatement,
    order_revenue / paid_orders AS average_order_value
FROM totals
