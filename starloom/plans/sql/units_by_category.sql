-- needs: order_fact_merge, catalogue_categories
SELECT c.product_category, count(DISTINCT c.stockcode) AS products,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
FROM catalogue_categories c LEFT JOIN order_fact_merge f USING (stockcode)
GROUP BY c.product_category
