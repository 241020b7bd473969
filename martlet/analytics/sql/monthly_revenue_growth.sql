-- uses: item_dataset, dim_products
WITH monthly AS (
    SELECT product_category_name AS category, month, sum(payment_value)::DECIMAL(18, 2) AS revenue
    FROM item_dataset SEMI JOIN dim_products USING (product_id)
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT m.category AS product_category_name, m.month, m.revenue,
    (sum(coalesce(m.revenue, 0)) OVER (PARTITION BY m.category ORDER BY m.month))::DECIMAL(18, 2)
        AS running_revenue,
    (m.revenue - last_month.revenue) / last_month.revenue AS month_growth,
    (m.revenue - last_year.revenue) / last_year.revenue AS year_growth
FROM monthly AS m
LEFT JOIN monthly AS last_month ON last_month.category IS NOT DISTINCT FROM m.category
    AND last_month.month = m.month - INTERVAL 1 MONTH AND last_month.revenue > 0
LEFT JOIN monthly AS last_year ON last_year.category IS NOT DISTINCT FROM m.category
    AND last_year.month = m.month - INTERVAL 12 MONTH AND last_year.revenue > 0
