-- uses: total_revenue, total_orders, total_customers, average_review_score, monthly_revenue
-- uses: orders_by_month, revenue_by_category, top_categories_by_revenue, revenue_by_seller
-- uses: top_sellers_by_revenue, revenue_by_customer_state, revenue_by_payment_type
-- uses: orders_by_payment_type, orders_by_review_score, order_value_by_review_score
-- uses: freight_by_installments
SELECT 'average_review_score' AS chart, NULL::VARCHAR AS label, average_review_score AS value
FROM average_review_score
UNION ALL SELECT 'total_revenue', NULL, * FROM total_revenue
UNION ALL SELECT 'total_orders', NULL, * FROM total_orders
UNION ALL SELECT 'total_customers', NULL, * FROM total_customers
UNION ALL SELECT 'monthly_revenue', left(month::VARCHAR, 7), revenue FROM monthly_revenue
UNION ALL SELECT 'orders_by_month', left(month::VARCHAR, 7), number_of_orders FROM orders_by_month
UNION ALL SELECT 'revenue_by_category', * FROM revenue_by_category
UNION ALL SELECT 'top_categories_by_revenue', * FROM top_categories_by_revenue
UNION ALL SELECT 'revenue_by_seller', * FROM revenue_by_seller
UNION ALL SELECT 'top_sellers_by_revenue', * FROM top_sellers_by_revenue
UNION ALL SELECT 'revenue_by_customer_state', * FROM revenue_by_customer_state
UNION ALL SELECT 'revenue_by_payment_type', * FROM revenue_by_payment_type
UNION ALL SELECT 'orders_by_payment_type', * FROM orders_by_payment_type
UNION ALL SELECT 'orders_by_review_score', * FROM orders_by_review_score
UNION ALL SELECT 'order_value_by_review_score', * FROM order_value_by_review_score
UNION ALL SELECT 'freight_by_installments', * FROM freight_by_installments
