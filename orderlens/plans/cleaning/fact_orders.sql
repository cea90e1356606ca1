-- One row per priced item of a sold order with a valid purchase time.
SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       if(isnan(i.freight_value), NULL, i.freight_value) AS freight_value,
       paid.total_payment, c.customer_state, c.customer_city,
       p.product_category_name, t.product_category_name_english,
       i.price + coalesce(if(isnan(i.freight_value), NULL, i.freight_value), 0) AS revenue,
       o.order_purchase_timestamp::DATE AS order_date,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
       i.price > quantile_cont(i.price, 0.999) OVER () + 1e-9 AS price_outlier
FROM ${timed_orders} o
JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN ${payment_totals} paid ON paid.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
WHERE o.order_status IN ('delivered', 'shipped', 'invoiced')
  AND o.order_purchase_timestamp IS NOT NULL
  AND NOT isnan(i.price)
