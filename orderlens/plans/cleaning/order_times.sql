-- One row per order and time column, with the raw text and the time if that text is valid.
SELECT order_id, order_status, column_name, text,
       CASE WHEN strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                 AND length(text) = 19 AND text >= '0001'
            THEN TRY_CAST(text AS TIMESTAMP) END AS time
FROM shop_orders
UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    )
)
