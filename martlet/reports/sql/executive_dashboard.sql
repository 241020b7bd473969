-- uses: chart_values
FROM chart_values
WHERE chart IN ('monthly_revenue', 'orders_by_month', 'revenue_by_category', 'revenue_by_seller',
    'revenue_by_customer_state', 'average_review_score')
