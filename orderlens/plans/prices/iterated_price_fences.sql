-- Each category's price fences, refitted without the prices outside them until none is.
WITH RECURSIVE refits (category, refit, items, prices) AS (
    SELECT product_category_name_english, 0, count(*), list(price)
    FROM ${fact_orders}
    WHERE product_category_name_english IS NOT NULL
    GROUP BY 1
    UNION ALL
    SELECT category, refit + 1, items, kept
    FROM (
        SELECT *, [p FOR p IN prices IF greatest(q[1] - p, p - q[2]) <= 4.5 * (q[2] - q[1]) + 1e-6] AS kept
        FROM (SELECT *, list_aggregate(prices, 'quantile_cont', [0.25, 0.75]) AS q FROM refits)
    )
    WHERE len(kept) < len(prices)
)
SELECT category AS product_category_name_english, refit AS rounds,
       len(prices) AS kept_items, items - len(prices) AS removed_items,
       q[1] - 4.5 * (q[2] - q[1]) AS lower_fence, q[2] + 4.5 * (q[2] - q[1]) AS upper_fence
FROM (SELECT *, list_aggregate(prices, 'quantile_cont', [0.25, 0.75]) AS q FROM refits)
QUALIFY refit = max(refit) OVER (PARTITION BY category)
