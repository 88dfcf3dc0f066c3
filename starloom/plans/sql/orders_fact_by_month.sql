-- needs: order_fact_merge
SELECT invoiceno, stockcode, customerid, quantity, invoicedate,
       date_trunc('month', invoicedate)::DATE AS month
FROM order_fact_merge
