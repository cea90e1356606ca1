-- The fact rows with the price quartiles, the fences, and the side of them that the price is on.
SELECT *,
       q1 - 4.5 * (q3 - q1) AS lower_fence,
       q3 + 4.5 * (q3 - q1) AS upper_fence,
       CASE WHEN price < lower_fence - 1e-6 THEN 'low' WHEN price > upper_fence + 1e-6 THEN 'high' END AS side
FROM (
    SELECT *, quantile_cont(price, 0.25) OVER () AS q1, quantile_cont(price, 0.75) OVER () AS q3
    FROM ${fact_orders}
)
