-- uses: dim_orders_context
WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS bought,
        coalesce(order_delivered_customer_date::DATE, 'infinity') AS arrived,
        order_estimated_delivery_date::DATE AS promised
    FROM dim_orders_context
    WHERE bought IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM spans
)
SELECT calendar_date,
    count(*) FILTER (bought = calendar_date) AS placed,
    count(*) FILTER (arrived > calendar_date) AS open_orders,
    count(*) FILTER (arrived > calendar_date AND promised < calendar_date) AS overdue_orders
FROM calendar JOIN spans ON bought <= calendar_date
GROUP BY calendar_date
