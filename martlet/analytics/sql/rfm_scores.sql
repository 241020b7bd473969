-- uses: purchases
WITH buyers AS (
    SELECT customer_unique_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
        count(*) AS orders, sum(paid)::DECIMAL(18, 2) AS spend, count(*) OVER () AS everyone
    FROM purchases
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // everyone)::INTEGER AS spend_score
FROM buyers
