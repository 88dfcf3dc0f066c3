-- needs: customer_revenue_all
WITH r AS (
  SELECT region, count(*) AS customers, CAST(round(sum(revenue), 2) AS DECIMAL(18,2)) AS revenue
  FROM customer_revenue_all GROUP BY region
), t AS (SELECT sum(revenue) AS total FROM r)
SELECT region, customers, revenue,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST(round(CAST(revenue AS DECIMAL(38,6)) * 100 / total, 3) AS DOUBLE) END AS share
FROM r, t
