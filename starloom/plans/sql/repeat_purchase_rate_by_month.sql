-- needs: order_fact_merge
WITH a AS (SELECT DISTINCT customerid, date_trunc('month', invoicedate)::DATE AS month FROM order_fact_merge WHERE invoicedate IS NOT NULL),
r AS (SELECT month, EXISTS (SELECT 1 FROM a b WHERE b.customerid = a.customerid AND b.month < a.month) AS again FROM a)
SELECT month, count(*) AS buyers, count(*) FILTER (again) AS repeat_buyers,
       CAST(round(CAST(count(*) FILTER (again) * 100 AS DECIMAL(18,6)) / count(*), 3) AS DOUBLE) AS repeat_rate
FROM r GROUP BY month
