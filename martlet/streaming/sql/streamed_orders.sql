-- uses: first_orders
SELECT * EXCLUDE (row_pos, customer_id, extract_date), row_pos AS source_row_pos FROM first_orders
