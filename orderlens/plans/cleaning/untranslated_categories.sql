-- The sales without an English category name, by the reason for it.
SELECT CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN product_category_name IS NULL THEN 'no_category'
            WHEN product_category_name IN (SELECT product_category_name FROM category_translation) THEN 'null_name'
            ELSE 'not_listed'
       END AS reason,
       product_category_name, count(*) AS item_count,
       count(DISTINCT product_id) AS product_count, sum(revenue::DECIMAL(30, 9))::DOUBLE AS revenue
FROM ${fact_orders}
WHERE product_category_name_english IS NULL
GROUP BY 1, 2
