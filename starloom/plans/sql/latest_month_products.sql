-- needs: order_fact_merge
WITH m AS (SELECT CAST(max(invoicedate) AS DATE) AS max_date FROM order_fact_merge)
SELECT stockcode, max_date, CAST(sum(quantity) AS BIGINT) AS units
FROM order_fact_merge, m
WHERE year(invoicedate) = year(max_date) AND month(invoicedate) = month(max_date)
GROUP BY stockcode, max_date
