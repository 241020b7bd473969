-- uses: translated_products, fact_order_items
SELECT product_category_name AS local_name,
    CASE
        WHEN product_category_name IS NULL THEN 'no_category'
        WHEN NOT is_listed THEN 'not_listed'
        ELSE 'no_translation'
    END AS reason,
    count(DISTINCT product_id) AS products,
    count(order_id) AS items,
    sum(payment_value)::DECIMAL(18, 2) AS revenue
FROM translated_products LEFT JOIN fact_order_items USING (product_id)
WHERE product_category_name_english IS NULL
GROUP BY ALL
