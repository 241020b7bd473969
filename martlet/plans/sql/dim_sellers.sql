-- uses: typed_sellers
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM typed_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_pos) = 1
