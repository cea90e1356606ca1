-- Null, unmatched, unused and hot keys of the seven links between the raw tables.
WITH links (link, child_table, key_column, parent_table) AS (
    VALUES (1, 'order_items', 'order_id', 'shop_orders'),
           (2, 'order_payments', 'order_id', 'shop_orders'),
           (3, 'order_reviews', 'order_id', 'shop_orders'),
           (4, 'shop_orders', 'customer_id', 'customers'),
           (5, 'order_items', 'product_id', 'products'),
           (6, 'order_items', 'seller_id', 'sellers'),
           (7, 'products', 'product_category_name', 'category_translation')
),
children (link, id) AS (
    SELECT 1, order_id FROM order_items
    UNION ALL SELECT 2, order_id FROM order_payments
    UNION ALL SELECT 3, order_id FROM order_reviews
    UNION ALL SELECT 4, customer_id FROM shop_orders
    UNION ALL SELECT 5, product_id FROM order_items
    UNION ALL SELECT 6, seller_id FROM order_items
    UNION ALL SELECT 7, product_category_name FROM products
),
parent_ids (parent_table, id) AS (
    SELECT 'shop_orders', order_id FROM shop_orders
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'sellers', seller_id FROM sellers
    UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
),
parents AS (SELECT link, id FROM parent_ids JOIN links USING (parent_table)),
unmatched AS (SELECT * FROM children ANTI JOIN parents USING (link, id)),
unused AS (SELECT * FROM parents ANTI JOIN children USING (link, id)),
sizes AS (SELECT link, count(id) AS size FROM children GROUP BY link, id)
SELECT child_table, key_column, parent_table,
       (SELECT count(*) FROM children WHERE link = l.link) AS child_rows,
       (SELECT count(*) FROM children WHERE link = l.link AND id IS NULL) AS null_rows,
       (SELECT count(id) FROM unmatched WHERE link = l.link) AS unmatched_rows,
       (SELECT count(DISTINCT id) FROM unmatched WHERE link = l.link) AS unmatched_keys,
       (SELECT count(*) FROM unused WHERE link = l.link) AS unused_parents,
       (SELECT coalesce(max(size), 0) FROM sizes WHERE link = l.link) AS max_rows_per_key
FROM links l
