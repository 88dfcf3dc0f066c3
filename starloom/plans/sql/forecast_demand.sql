-- needs: order_fact_merge
WITH l AS (SELECT date_trunc('week', max(invoicedate)::DATE + 1)::DATE - 7 AS last FROM order_fact_merge),
s AS (
  SELECT stockcode, (last - date_trunc('week', invoicedate)::DATE) // 7 AS age, sum(quantity) AS units
  FROM order_fact_merge, l WHERE date_trunc('week', invoicedate)::DATE <= last GROUP BY ALL
), w AS (  -- every week since a product's first sale
  SELECT p.stockcode, g.age, coalesce(s.units, 0) AS units
  FROM (SELECT stockcode, max(age) AS first FROM s GROUP BY stockcode) p, generate_series(0, p.first) g(age)
       LEFT JOIN s ON s.stockcode = p.stockcode AND s.age = g.age
), k AS (SELECT DISTINCT stockcode, step FROM s, generate_series(-3, 4) t(step))
SELECT k.stockcode, (last + (7 * step)::INTEGER) AS week,
       CASE WHEN step <= 0 THEN coalesce((SELECT sum(units) FROM s WHERE s.stockcode = k.stockcode AND s.age = -step), 0)::BIGINT END AS units,
       coalesce((SELECT sum(units * 0.95::DOUBLE ** age) / sum(0.95::DOUBLE ** age) FROM w
                 WHERE w.stockcode = k.stockcode AND age >= CASE WHEN step <= 0 THEN 4 ELSE 0 END), 0) AS forecast
FROM k, l
