-- uses: purchases
WITH visits AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_unique_id))::TIMESTAMP
        AS cohort_month
    FROM purchases
    WHERE customer_unique_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_unique_id) AS active_buyers,
    active_buyers / cohort_size AS retention,
    sum(paid)::DECIMAL(18, 2) AS revenue
FROM visits JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
