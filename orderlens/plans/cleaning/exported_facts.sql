-- The reporting columns of the fact table after a trip through CSV, where empty text is null.
SELECT nullif(order_id, '') AS order_id,
       order_item_id, order_purchase_timestamp, order_delivered_customer_date,
       price, freight_value, total_payment,
       nullif(customer_state, '') AS customer_state,
       nullif(customer_city, '') AS customer_city,
       nullif(product_category_name_english, '') AS product_category_name_english,
       revenue, order_date, year_month, price_outlier
FROM ${fact_orders}
