-- The orders whose value is outside the fences of all order values.
WITH totals AS (
    SELECT order_id, sum(revenue::DECIMAL(30, 9))::DOUBLE AS order_value,
           count(*) AS item_count, count(side) AS iqr_count
    FROM ${fenced_facts} GROUP BY order_id
),
measured AS (
    SELECT *, quantile_cont(order_value, 0.25) OVER () AS q1, quantile_cont(order_value, 0.75) OVER () AS q3
    FROM totals
)
SELECT order_id, order_value, item_count, iqr_count, if(order_value < q1, 'low', 'high') AS side
FROM measured
WHERE order_value NOT BETWEEN q1 - 4.5 * (q3 - q1) - 1e-6 AND q3 + 4.5 * (q3 - q1) + 1e-6
