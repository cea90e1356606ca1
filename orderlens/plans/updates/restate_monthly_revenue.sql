-- Each month's revenue and orders before and after the updates.
WITH earlier AS (
    SELECT year_month, order_id, sum(revenue::DECIMAL(30, 9))::DOUBLE AS was FROM ${fact_orders} GROUP BY ALL
),
later AS (
    SELECT year_month, order_id, sum(revenue::DECIMAL(30, 9))::DOUBLE AS now FROM ${refreshed_facts} GROUP BY ALL
)
SELECT year_month,
       coalesce(sum(was::DECIMAL(30, 9))::DOUBLE, 0) AS revenue_before,
       coalesce(sum(now::DECIMAL(30, 9))::DOUBLE, 0) AS revenue_after,
       count(was) AS orders_before, count(now) AS orders_after,
       count(*) FILTER (was IS NULL) AS orders_added, count(*) FILTER (now IS NULL) AS orders_removed
FROM earlier FULL JOIN later USING (year_month, order_id)
GROUP BY year_month
