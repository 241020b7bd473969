-- uses: order_dataset
SELECT weighted_avg(review_score::DOUBLE, items) AS average_review_score FROM order_dataset
