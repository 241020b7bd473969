-- uses: first_orders
SELECT * EXCLUDE (row_pos, customer_id, extract_date) FROM first_orders
