-- needs: order_fact_merge, price_history, categorize_products
WITH v AS (SELECT h.*, c.product_code FROM price_history h JOIN categorize_products c USING (stockcode)),
c AS (SELECT product_code, eff_start_date AS d, count(*) AS changed_products FROM v WHERE price_change <> 0 GROUP BY ALL),
f AS (SELECT product_code, invoicedate::DATE AS day, quantity FROM order_fact_merge JOIN categorize_products USING (stockcode) WHERE invoicedate IS NOT NULL),
s AS (SELECT min(day) AS lo, max(day) AS hi FROM f),
u AS (
  SELECT c.*, coalesce((SELECT sum(quantity) FROM f WHERE f.product_code = c.product_code AND day BETWEEN d - 30 AND d - 1), 0)::BIGINT AS b,
         coalesce((SELECT sum(quantity) FROM f WHERE f.product_code = c.product_code AND day BETWEEN d AND d + 29), 0)::BIGINT AS a
  FROM c
), p AS (
  SELECT c.product_code, c.d, avg(o.unitprice::DOUBLE) AS op, avg(n.unitprice::DOUBLE) AS np, sum(o.unitprice) = sum(n.unitprice) AS same
  FROM c JOIN v o ON o.product_code = c.product_code AND o.eff_start_date <= c.d - 1 AND c.d - 1 < o.eff_end_date
         JOIN v n ON n.stockcode = o.stockcode AND n.eff_start_date <= c.d AND c.d < n.eff_end_date
  GROUP BY ALL
)
SELECT product_code, d AS change_date, changed_products, b AS units_before, a AS units_after, op AS old_price, np AS new_price,
       CASE WHEN b > 0 AND NOT same AND d - 30 >= lo AND d + 29 <= hi THEN ((a - b) / b) / ((np - op) / op) END AS elasticity
FROM u LEFT JOIN p USING (product_code, d), s
