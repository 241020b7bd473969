-- uses: typed_products, typed_category_names
SELECT p.*, n.product_category_name_english, n.row_pos IS NOT NULL AS is_listed
FROM typed_products AS p
LEFT JOIN typed_category_names AS n ON p.product_category_name = n.product_category_name
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY p.row_pos, n.row_pos) = 1
