-- uses: chart_values
FROM chart_values
WHERE chart IN ('orders_by_payment_type', 'orders_by_review_score', 'top_sellers_by_revenue',
    'top_categories_by_revenue', 'order_value_by_review_score', 'freight_by_installments')
