-- The price quantiles and fences, and the items beyond each.
SELECT count(*) AS item_count, max(q1) AS q1, max(q3) AS q3, quantile_cont(price, 0.999) AS p999,
       max(lower_fence) AS lower_fence, max(upper_fence) AS upper_fence,
       count(*) FILTER (side = 'low') AS below_count,
       count(*) FILTER (side = 'high') AS above_count,
       count(*) FILTER (price_outlier) AS outlier_count
FROM ${fenced_facts}
