-- uses: fact_order_items, star_rows
WITH uses AS (
    SELECT payment_value,
        unnest(['dim_customers', 'dim_sellers', 'dim_products', 'dim_orders_context']) AS dimension,
        unnest([customer_id, seller_id, product_id, order_id]) AS id
    FROM fact_order_items
), entries AS (
    SELECT table_name AS dimension, key[1] AS id FROM star_rows WHERE table_name LIKE 'dim%'
)
SELECT dimension,
    count(*) FILTER (uses.id = entries.id) AS matched_items,
    count(uses.dimension) FILTER (id IS NULL) AS null_items,
    count(uses.id) FILTER (entries.id IS NULL) AS orphan_items,
    count(DISTINCT uses.id) FILTER (entries.id IS NULL) AS orphan_ids,
    count(entries.id) FILTER (uses.id IS NULL) AS unused_rows,
    coalesce(sum(payment_value) FILTER (entries.id IS NULL), 0)::DECIMAL(18, 2) AS lost_revenue
FROM uses FULL JOIN entries USING (dimension, id)
RIGHT JOIN unnest(['dim_customers', 'dim_sellers', 'dim_products', 'dim_orders_context'])
    AS names (dimension) USING (dimension)
GROUP BY dimension
