-- needs: order_rows
SELECT invoiceno, count(DISTINCT customerid) AS customers, count(*) AS lines
FROM order_rows GROUP BY invoiceno HAVING count(DISTINCT customerid) >= 2
