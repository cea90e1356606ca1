-- Null, invalid and valid order times per status and column.
SELECT order_status, column_name,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text IS NOT NULL AND time IS NULL) AS invalid_count,
       count(time) AS valid_count, min(time) AS earliest, max(time) AS latest
FROM ${order_times}
GROUP BY ALL
