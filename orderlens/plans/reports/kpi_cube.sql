-- The headline figures for every subset of month, state and category.
SELECT grouping(year_month, customer_state, product_category_name_english)::INT AS rollup_level,
       year_month, customer_state, product_category_name_english, sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count, count(side) AS iqr_count,
       sum(revenue::DECIMAL(30, 9))::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM ${fenced_facts}
GROUP BY CUBE (year_month, customer_state, product_category_name_english)
HAVING count(*) > 0
