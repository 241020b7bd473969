-- uses: order_dataset
SELECT payment_type, sum(items)::BIGINT AS number_of_orders FROM order_dataset GROUP BY ALL
