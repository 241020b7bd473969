-- uses: chart_values
FROM chart_values
WHERE chart IN ('total_revenue', 'total_orders', 'average_review_score', 'monthly_revenue',
    'revenue_by_payment_type', 'top_categories_by_revenue', 'top_sellers_by_revenue',
    'order_value_by_review_score')
