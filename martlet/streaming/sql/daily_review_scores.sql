-- uses: typed_reviews
WITH answers AS (
    SELECT review_score, review_answer_timestamp::DATE AS answer_date,
        extract_date <= answer_date + 7 AS in_time
    FROM typed_reviews
    WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
SELECT answer_date,
    count(*) FILTER (in_time) AS reviews,
    count(*) FILTER (in_time AND review_score <= 2) AS low_reviews,
    avg(review_score) FILTER (in_time) AS average_score,
    count(*) FILTER (NOT in_time) AS late_reviews
FROM answers
GROUP BY answer_date
