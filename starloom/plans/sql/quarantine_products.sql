-- needs: product_rows
SELECT feed_date, stockcode, description, unitprice, reason, count(*) AS rows
FROM product_rows WHERE reason IS NOT NULL
GROUP BY feed_date, stockcode, description, unitprice, reason
