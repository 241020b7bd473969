-- uses: chart_values
WITH answers AS (
    SELECT label, value, list_position([
        'total_revenue', 'total_orders', 'total_customers', 'average_review_score',
        'monthly_revenue', 'top_categories_by_revenue', 'top_sellers_by_revenue',
        'orders_by_payment_type', 'order_value_by_review_score', 'freight_by_installments',
        'revenue_by_customer_state'], chart) AS question_no
    FROM chart_values
)
SELECT question_no,
    (row_number() OVER (PARTITION BY question_no ORDER BY
        if(question_no IN (6, 7, 11), value, 0) DESC NULLS FIRST,
        if(question_no IN (9, 10), try_cast(label AS BIGINT), 0) NULLS LAST,
        label NULLS LAST))::INTEGER AS position,
    label, value
FROM answers
WHERE question_no IS NOT NULL
