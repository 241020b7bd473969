-- uses: revenue_by_seller
SELECT seller_id, row_number() OVER ranking AS position, revenue,
    (sum(revenue) OVER ranking)::DECIMAL(18, 2) AS cumulative_revenue,
    cumulative_revenue / sum(revenue) OVER () AS cumulative_share,
    position / count(*) OVER () AS seller_share
FROM revenue_by_seller
WHERE seller_id IS NOT NULL AND revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
