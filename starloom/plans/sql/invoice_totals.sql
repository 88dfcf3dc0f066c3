-- needs: order_fact_merge, current_prices
SELECT f.invoiceno, f.customerid, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(round(sum(f.quantity * p.unitprice), 2) AS DECIMAL(18,2)) AS value,
       max(f.invoicedate) AS invoice_time
FROM order_fact_merge f JOIN current_prices p USING (stockcode)
GROUP BY f.invoiceno, f.customerid
