-- uses: fact_order_items
SELECT sum(payment_value)::DECIMAL(18, 2) AS total_revenue FROM fact_order_items
