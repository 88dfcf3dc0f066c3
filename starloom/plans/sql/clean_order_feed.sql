-- needs: known_order_lines
SELECT invoiceno, stockcode, invoicedate, customerid, CAST(sum(quantity) AS BIGINT) AS quantity
FROM known_order_lines GROUP BY invoiceno, stockcode, invoicedate, customerid
