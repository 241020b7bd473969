-- uses: item_dataset, dim_orders_context
WITH shipments AS (
    SELECT seller_state, customer_state,
        epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM (SELECT DISTINCT order_id, seller_state, customer_state FROM item_dataset)
    JOIN dim_orders_context USING (order_id)
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND days >= 0
)
SELECT seller_state, customer_state,
    count(*) AS shipments,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (is_late) AS late_shipments
FROM shipments
GROUP BY seller_state, customer_state
