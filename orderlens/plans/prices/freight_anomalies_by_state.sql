-- The items whose freight is outside the fences of their customer's state.
WITH fact AS ${fact_orders},
quartiles AS (
    SELECT customer_state, quantile_cont(freight_value, 0.25) AS q1, quantile_cont(freight_value, 0.75) AS q3
    FROM fact GROUP BY ALL
)
SELECT order_id, order_item_id, customer_state, freight_value,
       q1 - 4.5 * (q3 - q1) AS lower_fence, q3 + 4.5 * (q3 - q1) AS upper_fence
FROM fact JOIN quartiles USING (customer_state)
WHERE freight_value NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6
