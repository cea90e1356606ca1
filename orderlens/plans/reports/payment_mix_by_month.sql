-- The payments of sold orders per purchase month and method.
SELECT year_month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount), 0)::DOUBLE AS paid,
       100 * paid / nullif(sum(sum(amount)) OVER (PARTITION BY year_month), 0) AS paid_pct
FROM (SELECT *, if(isnan(payment_value), NULL, payment_value)::DECIMAL(30, 9) AS amount FROM order_payments)
JOIN (SELECT DISTINCT order_id, year_month FROM ${fact_orders}) USING (order_id)
GROUP BY year_month, payment_type
