-- The orders whose items and payments differ, in whole cents.
WITH charged AS (
    SELECT order_id, sum((price + coalesce(if(isnan(freight_value), NULL, freight_value), 0))::DECIMAL(30, 9)) AS due
    FROM order_items WHERE NOT isnan(price) GROUP BY order_id
)
SELECT order_id,
       round(coalesce(due, 0) * 100)::BIGINT AS due_cents,
       round(coalesce(total_payment, 0)::DECIMAL(30, 9) * 100)::BIGINT AS paid_cents,
       paid_cents - due_cents AS gap_cents
FROM charged FULL JOIN ${payment_totals} USING (order_id)
WHERE gap_cents <> 0
