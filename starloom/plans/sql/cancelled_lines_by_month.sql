-- needs: order_rows, customer_dim_scd1
WITH l AS (
  SELECT DISTINCT invoiceno, stockcode, quantity, invoicedate, customerid FROM order_rows
  WHERE starts_with(invoiceno, 'C')
), q AS (
  SELECT *, TRY_CAST(quantity AS BIGINT) AS qty,
         date_trunc('month', CASE WHEN regexp_full_match(invoicedate,
              '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END)::DATE AS month
  FROM l WHERE regexp_full_match(quantity, '-?[0-9]+') AND TRY_CAST(quantity AS BIGINT) IS NOT NULL
)
SELECT q.month, d.country, count(*) AS lines, CAST(-sum(q.qty) AS BIGINT) AS units_returned
FROM q LEFT JOIN customer_dim_scd1 d USING (customerid)
GROUP BY q.month, d.country
