-- The fact rows, in the columns that are known as soon as an item meets its order.
SELECT order_id, order_item_id, order_date, year_month, price, freight_value, revenue,
       customer_state, product_category_name_english
FROM ${fact_orders}
