-- The joined rows that cleaning drops.
SELECT * FROM ${checked_order_rows} WHERE reason IS NOT NULL
