-- For each month, the price quantiles of all sales up to its end, and what their fences flag.
WITH fact AS ${fact_orders},
history AS (
    SELECT m.year_month, f.year_month AS sold_in, price,
           quantile_cont(price, [0.25, 0.75, 0.999]) OVER (PARTITION BY m.year_month) AS q
    FROM (SELECT DISTINCT year_month FROM fact) m JOIN fact f ON f.year_month <= m.year_month
),
judged AS (
    SELECT *, greatest(q[1] - price, price - q[2]) > 4.5 * (q[2] - q[1]) + 1e-6 AS flagged FROM history
)
SELECT year_month, count(*) AS history_items, q[1] AS q1, q[2] AS q3, q[3] AS p999,
       count(*) FILTER (flagged) AS history_flagged,
       count(*) FILTER (flagged AND sold_in = year_month) AS month_flagged
FROM judged
GROUP BY ALL
