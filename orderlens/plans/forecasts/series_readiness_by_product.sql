-- Per product, whether its last month is dropped and whether enough months remain.
SELECT product_id, count(*) AS month_count, min(year_month) AS first_month, max(year_month) AS last_month,
       arg_max(revenue, year_month) AS last_revenue, median(revenue) AS median_revenue,
       last_revenue < 0.2 * median_revenue - 1e-9 AS last_dropped,
       greatest(month_count - last_dropped::INT - 3, 0) AS feature_rows,
       feature_rows >= 4 AS can_forecast
FROM ${product_months}
GROUP BY product_id
