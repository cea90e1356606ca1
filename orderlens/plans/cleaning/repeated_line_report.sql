-- Monthly revenue with and without the repeats of item lines.
SELECT year_month, count(*) AS item_count,
       count(*) FILTER (copy_no = 1) AS line_count,
       count(*) FILTER (copy_no = 2) AS repeated_lines,
       sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue,
       (sum(revenue::DECIMAL(30, 9)) FILTER (copy_no = 1))::DOUBLE AS revenue_once
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id) AS copy_no FROM ${fact_orders})
GROUP BY year_month
