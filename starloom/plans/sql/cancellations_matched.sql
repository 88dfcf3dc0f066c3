-- needs: order_rows, order_fact_merge
WITH l AS (
  SELECT DISTINCT invoiceno, stockcode, quantity, invoicedate, customerid FROM order_rows
  WHERE starts_with(invoiceno, 'C') AND regexp_full_match(quantity, '-[0-9]+') AND TRY_CAST(quantity AS BIGINT) < 0
), c AS (
  SELECT invoiceno, stockcode, customerid, CAST(-sum(CAST(quantity AS BIGINT)) AS BIGINT) AS units,
         max(CASE WHEN regexp_full_match(invoicedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                  THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END) AS cancelled_at
  FROM l GROUP BY ALL
)
SELECT c.invoiceno, c.stockcode, c.customerid, c.units, c.cancelled_at, p.invoiceno AS purchase_invoiceno,
       p.invoicedate AS purchased_at, date_diff('day', p.invoicedate::DATE, c.cancelled_at::DATE) AS days_between
FROM c LEFT JOIN order_fact_merge p
  ON p.stockcode = c.stockcode AND p.customerid = c.customerid AND p.invoicedate <= c.cancelled_at AND NOT starts_with(p.invoiceno, 'C')
QUALIFY row_number() OVER (PARTITION BY c.invoiceno, c.stockcode, c.customerid ORDER BY p.invoicedate DESC NULLS LAST, p.invoiceno DESC) = 1
