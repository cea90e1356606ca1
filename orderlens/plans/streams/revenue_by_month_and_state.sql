-- Revenue, items and distinct orders per purchase month and customer state.
SELECT year_month, customer_state, sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count
FROM ${fact_orders}
GROUP BY ALL
