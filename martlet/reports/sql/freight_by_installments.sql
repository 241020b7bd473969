-- uses: fact_order_items
SELECT payment_installments, sum(freight_value) / count(freight_value) AS average_freight
FROM fact_order_items
GROUP BY ALL
