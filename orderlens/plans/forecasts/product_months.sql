-- Revenue and distinct orders per product and purchase month.
SELECT product_id, year_month, sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count
FROM ${fact_orders}
WHERE product_id IS NOT NULL
GROUP BY ALL
