-- What the price fences flag for each of four multipliers.
WITH fact AS ${fact_orders},
fences AS (
    SELECT k, items, q1 - k * (q3 - q1) AS lower_fence, q3 + k * (q3 - q1) AS upper_fence
    FROM (
        SELECT unnest([1.5, 3.0, 4.5, 6.0]::DOUBLE[]) AS k, count(*) AS items,
               quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
        FROM fact
    )
)
SELECT k, lower_fence, upper_fence, count(order_id) AS flagged_items,
       count(DISTINCT order_id) AS flagged_orders, coalesce(sum(revenue::DECIMAL(30, 9))::DOUBLE, 0) AS flagged_revenue,
       100 * count(order_id) / nullif(items, 0) AS flagged_pct
FROM fences LEFT JOIN fact ON price NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6
GROUP BY k, lower_fence, upper_fence, items
