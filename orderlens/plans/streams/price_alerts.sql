-- The distinct item lines priced outside the fences of the months before their purchase.
WITH fact AS ${fact_orders},
quartiles AS (
    SELECT m.year_month, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM (SELECT DISTINCT year_month FROM fact) m JOIN fact f ON f.year_month < m.year_month
    GROUP BY m.year_month
)
SELECT DISTINCT order_id, order_item_id, year_month, price,
       q1 - 4.5 * (q3 - q1) AS lower_fence, q3 + 4.5 * (q3 - q1) AS upper_fence
FROM fact JOIN quartiles USING (year_month)
WHERE price NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6
