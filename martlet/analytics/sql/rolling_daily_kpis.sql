-- uses: purchases
SELECT purchase_date,
    count(*) FILTER (day = purchase_date) AS orders,
    (sum(paid) FILTER (day = purchase_date))::DECIMAL(18, 2) AS revenue,
    (sum(paid) FILTER (day > purchase_date - 7))::DECIMAL(18, 2) AS revenue_7d,
    sum(paid)::DECIMAL(18, 2) AS revenue_28d,
    count(DISTINCT customer_unique_id) AS buyers_28d
FROM (SELECT DISTINCT day AS purchase_date FROM purchases)
JOIN purchases ON day BETWEEN purchase_date - 27 AND purchase_date
GROUP BY purchase_date
