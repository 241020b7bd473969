-- uses: typed_reviews
WITH totals AS (
    SELECT order_id, count(*) AS review_rows, count(review_score) AS scored_rows,
        avg(review_score) AS mean_score, sum(review_score) AS total,
        abs(total) // scored_rows AS whole, 2 * (abs(total) % scored_rows) AS twice_rest
    FROM typed_reviews
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, review_rows, scored_rows, mean_score,
    (sign(total) * CASE
        WHEN twice_rest < scored_rows THEN whole
        WHEN twice_rest > scored_rows THEN whole + 1
        ELSE whole + whole % 2
    END)::BIGINT AS review_score
FROM totals
