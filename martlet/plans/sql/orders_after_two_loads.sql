-- uses: typed_orders
SELECT * EXCLUDE (row_pos, customer_id, extract_date),
    if(extract_date < '2023-07-01', 1, 2) AS loaded_in_run
FROM typed_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_in_run, row_pos) = 1
