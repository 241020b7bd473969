-- uses: star_rows, early_star_rows
SELECT table_name,
    count(early.key) AS early_rows,
    count(later.key) AS all_rows,
    count(*) FILTER (later.content != early.content) AS differing_rows
FROM unnest(['dim_customers', 'dim_sellers', 'dim_products', 'dim_orders_context',
    'fact_order_items']) AS names (table_name)
LEFT JOIN star_rows AS later USING (table_name)
LEFT JOIN early_star_rows AS early USING (table_name, key)
GROUP BY table_name
