-- Each sold order's revenue against its payments, in whole cents.
SELECT order_id,
       round(sum(revenue::DECIMAL(30, 9)) * 100)::BIGINT AS revenue_cents,
       round(max(total_payment)::DECIMAL(30, 9) * 100)::BIGINT AS paid_cents,
       paid_cents - revenue_cents AS gap_cents,
       CASE sign(gap_cents) WHEN 0 THEN 'matched' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid'
            ELSE 'unpaid' END AS outcome
FROM ${fact_orders}
GROUP BY order_id
