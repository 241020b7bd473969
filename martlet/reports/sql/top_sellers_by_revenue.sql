-- uses: revenue_by_seller
FROM revenue_by_seller ORDER BY revenue DESC NULLS FIRST, seller_id NULLS LAST LIMIT 10
