-- uses: typed_order_items, typed_orders, typed_payments, typed_reviews
WITH arrivals (table_name, order_id, arrived) AS (
    SELECT 'raw_orders', order_id, extract_date FROM typed_orders
    UNION ALL SELECT 'raw_payments', order_id, extract_date FROM typed_payments
    UNION ALL SELECT 'raw_reviews', order_id, extract_date FROM typed_reviews
), first_items AS (
    SELECT order_id, min(extract_date) AS items_arrived
    FROM typed_order_items WHERE order_item_id IS NOT NULL GROUP BY order_id
)
SELECT table_name, (arrived - items_arrived)::INTEGER AS delay_days, count(*) AS "rows"
FROM arrivals LEFT JOIN first_items USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY ALL
