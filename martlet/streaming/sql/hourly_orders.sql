-- uses: first_orders
SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start,
    count(*) AS orders,
    (sum(count(*)) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING))::BIGINT AS orders_24h
FROM first_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY hour_start
