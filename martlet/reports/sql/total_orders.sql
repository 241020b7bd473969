-- uses: order_dataset
SELECT count(*) AS total_orders FROM order_dataset
