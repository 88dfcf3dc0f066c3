SELECT invoiceno, stockcode, quantity, invoicedate, customerid,
       count(*) AS copies, min(batch_hour) AS first_arrival, max(batch_hour) AS last_arrival
FROM order_lines GROUP BY ALL HAVING count(*) > 1
