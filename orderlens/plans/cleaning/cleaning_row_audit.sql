-- Row counts from the raw tables to the fact table.
SELECT (SELECT count(*) FROM shop_orders) AS order_rows,
       (SELECT count(*) FROM order_items) AS item_rows,
       (SELECT count(*) FROM order_items ANTI JOIN shop_orders USING (order_id)) AS orphan_item_rows,
       (SELECT count(*) FROM shop_orders ANTI JOIN order_items USING (order_id)) AS empty_orders,
       count(*) AS joined_rows,
       count(*) FILTER (reason <> 'status') AS dropped_missing,
       count(*) FILTER (reason = 'status') AS dropped_status,
       count(*) FILTER (reason IS NULL) AS fact_rows
FROM ${checked_order_rows}
