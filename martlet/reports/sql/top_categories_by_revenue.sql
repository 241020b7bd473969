-- uses: revenue_by_category
FROM revenue_by_category ORDER BY revenue DESC NULLS FIRST, product_category_name NULLS LAST LIMIT 10
