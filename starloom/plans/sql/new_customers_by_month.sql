-- needs: customer_dim_scd1
SELECT date_trunc('month', record_insert_date)::DATE AS month, country, count(*) AS new_customers
FROM customer_dim_scd1 GROUP BY 1, 2
