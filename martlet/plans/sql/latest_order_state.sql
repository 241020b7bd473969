-- uses: typed_orders
SELECT * EXCLUDE (row_pos, customer_id, extract_date), row_pos AS source_row_pos
FROM typed_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_pos DESC) = 1
