-- needs: customer_dim_scd1, product_dim_scd2, order_fact_merge
SELECT 'customer_dim' AS table_name, count(*) AS row_count FROM customer_dim_scd1
UNION ALL SELECT 'products_dim', count(*) FROM product_dim_scd2
UNION ALL SELECT 'orders_fact', count(*) FROM order_fact_merge
