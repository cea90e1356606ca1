-- The mean score of each order's distinct, validly scored reviews.
SELECT order_id, avg(review_score) AS score
FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5)
GROUP BY order_id
