-- The orders with their five times parsed.
SELECT order_id, o.customer_id, o.order_status,
       max(time) FILTER (column_name = 'order_purchase_timestamp') AS order_purchase_timestamp,
       max(time) FILTER (column_name = 'order_approved_at') AS order_approved_at,
       max(time) FILTER (column_name = 'order_delivered_carrier_date') AS order_delivered_carrier_date,
       max(time) FILTER (column_name = 'order_delivered_customer_date') AS order_delivered_customer_date,
       max(time) FILTER (column_name = 'order_estimated_delivery_date') AS order_estimated_delivery_date
FROM shop_orders o JOIN ${order_times} USING (order_id)
GROUP BY ALL
