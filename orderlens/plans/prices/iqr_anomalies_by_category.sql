-- The items priced outside the fences of their category.
WITH fact AS ${fact_orders},
quartiles AS (
    SELECT product_category_name_english, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM fact GROUP BY ALL
)
SELECT order_id, order_item_id, product_category_name_english, price,
       q1 - 4.5 * (q3 - q1) AS lower_fence, q3 + 4.5 * (q3 - q1) AS upper_fence
FROM fact JOIN quartiles USING (product_category_name_english)
WHERE price NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6
