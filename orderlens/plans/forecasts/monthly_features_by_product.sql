-- Every product's monthly totals without an incomplete last month, with their lags.
SELECT product_id, year_month, revenue, order_count, row_number() OVER in_time - 1 AS t,
       lag(revenue, 1) OVER in_time AS lag1, lag(revenue, 2) OVER in_time AS lag2,
       lag(revenue, 3) OVER in_time AS lag3, (lag1 + lag2 + lag3) / 3 AS rolling3
FROM ${product_months} JOIN ${series_readiness_by_product} USING (product_id)
WHERE NOT (last_dropped AND year_month = last_month)
WINDOW in_time AS (PARTITION BY product_id ORDER BY year_month)
QUALIFY t >= 3
