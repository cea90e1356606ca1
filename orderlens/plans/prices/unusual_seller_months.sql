-- The months outside the revenue fences of a seller with at least seven months.
WITH monthly AS (
    SELECT seller_id, year_month, sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue FROM ${fact_orders} GROUP BY ALL
),
quartiles AS (
    SELECT seller_id, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3
    FROM monthly GROUP BY seller_id HAVING count(*) >= 7
)
SELECT seller_id, year_month, revenue,
       q1 - 4.5 * (q3 - q1) AS lower_fence, q3 + 4.5 * (q3 - q1) AS upper_fence
FROM monthly JOIN quartiles USING (seller_id)
WHERE revenue NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6
