-- uses: dim_sellers, fact_order_items, dim_orders_context
WITH scores AS (
    SELECT seller_id, avg(review_score) AS score
    FROM (SELECT DISTINCT seller_id, order_id, review_score FROM fact_order_items)
    GROUP BY seller_id
)
SELECT seller_id, seller_state,
    count(order_id) AS items,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT product_id) AS products,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS price_total,
    any_value(score) AS average_score,
    count(order_delivered_carrier_date > shipping_limit_date) AS timed_items,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items,
    late_items / nullif(timed_items, 0) AS late_rate
FROM dim_sellers
LEFT JOIN scores USING (seller_id)
LEFT JOIN fact_order_items USING (seller_id)
LEFT JOIN dim_orders_context USING (order_id)
GROUP BY seller_id, seller_state
