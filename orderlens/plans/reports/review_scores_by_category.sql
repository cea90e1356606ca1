-- Review scores per category, for normal and for anomalous prices.
SELECT product_category_name_english, iqr_price_flag,
       count(*) AS order_count, count(score) AS reviewed_orders, avg(score) AS avg_score
FROM (
    SELECT DISTINCT order_id, product_category_name_english, side IS NOT NULL AS iqr_price_flag
    FROM ${fenced_facts}
)
LEFT JOIN ${order_scores} USING (order_id)
GROUP BY ALL
