-- The fact table, built from scratch on the merged orders.
WITH merged AS ${merged_orders}
SELECT order_id, order_item_id, order_status, order_purchase_timestamp, price, freight_value, total_payment,
       customer_state, product_category_name_english, revenue, year_month, price_outlier
FROM (WITH shop_orders AS (SELECT * FROM merged) SELECT * FROM ${fact_orders})
