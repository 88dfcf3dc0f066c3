-- needs: order_fact_merge, current_products
SELECT c.stockcode, c.description,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units, count(f.stockcode) AS lines,
       count(DISTINCT f.invoiceno) AS invoices, count(DISTINCT f.customerid) AS buyers
FROM current_products c LEFT JOIN order_fact_merge f USING (stockcode)
GROUP BY c.stockcode, c.description
