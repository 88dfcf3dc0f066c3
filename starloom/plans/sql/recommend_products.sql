-- needs: basket_pairs, order_fact_merge
WITH d AS (
  SELECT stockcode_a AS b, stockcode_b AS p, invoices / ka AS share FROM basket_pairs
  UNION ALL SELECT stockcode_b, stockcode_a, invoices / kb FROM basket_pairs
), f AS (SELECT DISTINCT customerid, stockcode FROM order_fact_merge),
o AS (
  SELECT f.customerid, d.p AS stockcode, d.share AS score, d.b AS because_of FROM f JOIN d ON d.b = f.stockcode
  WHERE NOT EXISTS (SELECT 1 FROM f g WHERE g.customerid = f.customerid AND g.stockcode = d.p)
  QUALIFY row_number() OVER (PARTITION BY f.customerid, d.p ORDER BY d.share DESC, d.b) = 1
)
SELECT customerid, CAST(row_number() OVER (PARTITION BY customerid ORDER BY score DESC, stockcode) AS INT) AS rank, stockcode, score, because_of
FROM o QUALIFY rank <= 3
