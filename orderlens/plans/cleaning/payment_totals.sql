-- The payment total and payment count of every order.
SELECT order_id,
       sum(if(isnan(payment_value), NULL, payment_value)::DECIMAL(30, 9))::DOUBLE AS total_payment,
       count(*) AS payment_count
FROM order_payments
GROUP BY order_id
