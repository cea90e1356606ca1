-- The items priced outside the fences of all sales.
SELECT order_id, order_item_id, order_date, price, customer_state, product_category_name_english, side
FROM ${fenced_facts}
WHERE side IS NOT NULL
