-- uses: item_dataset
SELECT month, count(DISTINCT order_id) AS number_of_orders FROM item_dataset GROUP BY ALL
