-- Raw order lines trimmed, blank as null.
SELECT nullif(trim(invoiceno, ' '), '') AS invoiceno,
       nullif(trim(stockcode, ' '), '') AS stockcode,
       nullif(trim(quantity, ' '), '') AS quantity,
       nullif(trim(invoicedate, ' '), '') AS invoicedate,
       nullif(trim(customerid, ' '), '') AS customerid,
       batch_hour
FROM order_lines
