-- needs: order_fact_merge, catalogue_categories, current_prices
WITH s AS (
  SELECT f.stockcode, sum(f.quantity) AS units, sum(f.quantity * p.unitprice) AS value
  FROM order_fact_merge f JOIN current_prices p USING (stockcode) GROUP BY f.stockcode
)
SELECT c.product_code, count(*) AS products,
       CAST(coalesce(sum(s.units), 0) AS BIGINT) AS units,
       CAST(coalesce(round(sum(s.value), 2), 0) AS DECIMAL(18,2)) AS revenue
FROM catalogue_categories c LEFT JOIN s USING (stockcode)
GROUP BY c.product_code
