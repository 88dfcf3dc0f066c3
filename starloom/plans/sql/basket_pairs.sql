-- needs: order_fact_merge
WITH i AS (SELECT DISTINCT invoiceno, stockcode FROM order_fact_merge),
n AS (SELECT count(DISTINCT invoiceno) AS n FROM i),
c AS (SELECT stockcode, count(*) AS k FROM i GROUP BY stockcode),
p AS (SELECT a.stockcode AS stockcode_a, b.stockcode AS stockcode_b, count(*) AS invoices
      FROM i a JOIN i b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode GROUP BY ALL)
SELECT p.*, n.n, ca.k AS ka, cb.k AS kb FROM p, n, c ca, c cb
WHERE 1000 * invoices >= n.n AND ca.stockcode = stockcode_a AND cb.stockcode = stockcode_b
