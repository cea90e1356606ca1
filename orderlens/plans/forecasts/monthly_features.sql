-- The monthly totals without an incomplete last month, with their lags and the holdout mark.
WITH kept AS (
    SELECT * FROM ${monthly_revenue}
    QUALIFY year_month < max(year_month) OVER () OR revenue >= 0.2 * median(revenue) OVER () - 1e-9
)
SELECT year_month, revenue, order_count, row_number() OVER in_time - 1 AS t,
       lag(revenue, 1) OVER in_time AS lag1, lag(revenue, 2) OVER in_time AS lag2,
       lag(revenue, 3) OVER in_time AS lag3, (lag1 + lag2 + lag3) / 3 AS rolling3,
       row_number() OVER (ORDER BY year_month DESC) <= 3 AS is_holdout
FROM kept
WINDOW in_time AS (ORDER BY year_month)
QUALIFY t >= 3
