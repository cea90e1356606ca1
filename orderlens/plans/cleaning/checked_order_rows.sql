-- Every order with each of its items, or once if it has none, and the first cleaning rule that it fails.
SELECT o.order_id, i.order_item_id, o.order_status, o.order_purchase_timestamp,
       if(isnan(i.price), NULL, i.price) AS price,
       CASE WHEN timed.order_purchase_timestamp IS NULL THEN 'no_purchase_time'
            WHEN i.order_id IS NULL THEN 'no_items'
            WHEN i.price IS NULL OR isnan(i.price) THEN 'no_price'
            WHEN coalesce(o.order_status, '') NOT IN ('delivered', 'shipped', 'invoiced') THEN 'status'
       END AS reason
FROM shop_orders o
JOIN ${timed_orders} timed ON timed.order_id = o.order_id
LEFT JOIN order_items i ON i.order_id = o.order_id
