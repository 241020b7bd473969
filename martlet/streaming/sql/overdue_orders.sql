-- uses: typed_orders, first_orders
WITH resolutions AS (
    SELECT order_id, min(extract_date) AS resolved_on
    FROM typed_orders
    WHERE order_delivered_customer_date IS NOT NULL OR order_status IN ('canceled', 'unavailable')
    GROUP BY order_id
), deadlines AS (
    SELECT order_id, order_estimated_delivery_date::DATE + 1 AS due_date,
        (SELECT max(extract_date) FROM typed_orders) AS clock
    FROM first_orders
)
SELECT order_id, due_date, resolved_on,
    (coalesce(resolved_on, clock) - due_date)::INTEGER AS days_overdue
FROM deadlines LEFT JOIN resolutions USING (order_id)
WHERE due_date < clock AND (resolved_on IS NULL OR resolved_on > due_date)
