-- needs: customer_dim_scd1
SELECT country, count(*) AS count_of_customers,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM customer_dim_scd1 GROUP BY country
