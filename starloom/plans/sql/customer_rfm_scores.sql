-- needs: order_fact_merge, current_prices
WITH c AS (
  SELECT customerid, date_diff('day', max(invoicedate)::DATE, (SELECT max(invoicedate)::DATE FROM order_fact_merge)) AS recency_days,
         count(DISTINCT invoiceno) AS frequency, CAST(round(sum(quantity * unitprice), 2) AS DECIMAL(18,2)) AS monetary
  FROM order_fact_merge JOIN current_prices USING (stockcode) GROUP BY customerid
), w AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1 AS wr,
         rank() OVER (ORDER BY frequency) - 1 AS wf, rank() OVER (ORDER BY monetary) - 1 AS wm
  FROM c
)
SELECT customerid, recency_days, frequency, monetary, CAST(1 + 5 * wr // n AS INT) AS recency_score,
       CAST(1 + 5 * wf // n AS INT) AS frequency_score, CAST(1 + 5 * wm // n AS INT) AS monetary_score
FROM w
