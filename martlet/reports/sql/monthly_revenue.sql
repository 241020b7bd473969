-- uses: item_dataset
SELECT month, sum(payment_value)::DECIMAL(18, 2) AS revenue FROM item_dataset GROUP BY ALL
