-- needs: order_fact_merge
SELECT lines, count(*) AS invoices, CAST(sum(units) AS BIGINT) AS units FROM (
  SELECT invoiceno, count(*) AS lines, sum(quantity) AS units FROM order_fact_merge GROUP BY invoiceno
) GROUP BY lines
