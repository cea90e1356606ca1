-- Revenue, price anomalies and review scores per seller.
WITH fact AS ${fenced_facts},
sales AS (
    SELECT seller_id, sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue, count(*) AS item_count, count(side) AS iqr_count
    FROM fact GROUP BY seller_id
),
scores AS (
    SELECT seller_id, count(*) AS order_count, count(score) AS reviewed_orders, avg(score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM fact) LEFT JOIN ${order_scores} USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, seller_state, revenue, item_count, iqr_count, order_count, reviewed_orders, avg_score
FROM sales JOIN scores USING (seller_id) LEFT JOIN sellers USING (seller_id)
