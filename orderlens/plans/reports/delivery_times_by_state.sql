-- Days from purchase to delivery, and late orders, per state and month.
WITH delivered AS (
    SELECT *, date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400 AS days
    FROM ${timed_orders} LEFT JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND days >= 0
)
SELECT customer_state, strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS order_count,
       avg(days) AS avg_days, median(days) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) AS late_orders
FROM delivered
GROUP BY ALL
