-- uses: typed_customers
WITH starts AS (
    SELECT *, (customer_zip_code_prefix, customer_city, customer_state) AS address
    FROM typed_customers
    WHERE customer_id IS NOT NULL
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY row_pos)
)
SELECT customer_id, (row_number() OVER history)::INTEGER AS version_no,
    customer_zip_code_prefix, customer_city, customer_state,
    extract_date AS valid_from,
    lead(extract_date) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY row_pos)
