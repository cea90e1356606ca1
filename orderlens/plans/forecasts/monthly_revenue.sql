-- Revenue, distinct orders and items per purchase month.
SELECT year_month, sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM ${fact_orders}
GROUP BY year_month
