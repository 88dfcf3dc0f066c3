-- needs: customer_revenue_all
SELECT * FROM (
  SELECT CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank,
         customerid, country, revenue
  FROM customer_revenue_all
) WHERE rank <= 10
