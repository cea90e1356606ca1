-- The latest update of every updated order, and its number of distinct updates.
SELECT order_id, update_id, changed_at, order_status,
       coalesce(order_status IN ('delivered', 'shipped', 'invoiced'), false) AS status_kept,
       count(DISTINCT update_id) OVER (PARTITION BY order_id) AS update_count
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
