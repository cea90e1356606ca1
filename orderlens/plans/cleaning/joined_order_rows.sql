-- Every order with each of its items, or once if it has none, before any cleaning.
SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
       if(isnan(i.price), NULL, i.price) AS price,
       if(isnan(i.freight_value), NULL, i.freight_value) AS freight_value,
       paid.total_payment, c.customer_state, c.customer_city,
       p.product_category_name, t.product_category_name_english
FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN ${payment_totals} paid ON paid.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
