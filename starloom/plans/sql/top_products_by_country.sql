-- needs: order_fact_merge, customer_dim_scd1
SELECT * FROM (
  SELECT d.country, f.stockcode, CAST(sum(f.quantity) AS BIGINT) AS units,
         CAST(dense_rank() OVER (PARTITION BY d.country ORDER BY sum(f.quantity) DESC) AS INTEGER) AS rank
  FROM order_fact_merge f JOIN customer_dim_scd1 d USING (customerid)
  GROUP BY d.country, f.stockcode
) WHERE rank <= 3
