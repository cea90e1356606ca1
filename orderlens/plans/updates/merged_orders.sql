-- Every order in its latest version.
SELECT * EXCLUDE (update_id, changed_at), update_id, changed_at
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, NULL FROM shop_orders ANTI JOIN order_updates USING (order_id)
