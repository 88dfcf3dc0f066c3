-- needs: order_fact_merge
SELECT customerid, count(DISTINCT invoiceno) AS invoices, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       min(invoicedate) AS first_invoice, max(invoicedate) AS last_invoice
FROM order_fact_merge GROUP BY customerid
