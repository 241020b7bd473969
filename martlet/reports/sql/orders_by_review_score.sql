-- uses: order_dataset
SELECT review_score, sum(items)::BIGINT AS number_of_orders FROM order_dataset GROUP BY ALL
