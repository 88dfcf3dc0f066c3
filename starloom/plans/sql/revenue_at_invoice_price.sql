-- needs: order_fact_merge, product_dim_scd2, customer_dim_scd1
SELECT d.country, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(round(sum(f.quantity * v.unitprice), 2) AS DECIMAL(18,2)) AS revenue
FROM order_fact_merge f
JOIN product_dim_scd2 v ON v.stockcode = f.stockcode
  AND v.eff_start_date <= CAST(f.invoicedate AS DATE) AND CAST(f.invoicedate AS DATE) < v.eff_end_date
JOIN customer_dim_scd1 d ON d.customerid = f.customerid
WHERE f.invoicedate IS NOT NULL
GROUP BY d.country
