-- needs: quarantine_customers, order_rows, customer_dim_scd1, product_dim_scd2
WITH q AS (
  SELECT DISTINCT trim(country, ' ') AS country, trim(customerid, ' ') AS customerid
  FROM quarantine_customers WHERE reason = 'unknown_country'
), lost AS (SELECT * FROM q WHERE customerid NOT IN (SELECT customerid FROM customer_dim_scd1)),
l AS (
  SELECT DISTINCT invoiceno, stockcode, quantity, invoicedate, customerid FROM order_rows
  WHERE regexp_full_match(quantity, '-?[0-9]+') AND TRY_CAST(quantity AS BIGINT) > 0
    AND stockcode IN (SELECT stockcode FROM product_dim_scd2 WHERE eff_end_date = DATE '2099-12-31')
), n AS (SELECT customerid, count(*) AS lines, sum(quantity::BIGINT) AS units FROM l GROUP BY customerid),
t AS (SELECT DISTINCT country, lower(nfc_normalize(country)) AS a FROM q),
r AS (SELECT name.common AS name, lower(nfc_normalize(name.common)) AS b FROM country_ref),
m AS (  -- one edit: equal before a place, and after it but for what the edit changed
  SELECT country, name, CASE WHEN a = b THEN 0 ELSE 1 END AS edits
  FROM t, r WHERE a = b OR EXISTS (SELECT 1 FROM generate_series(0, length(b)) g(i) WHERE a[1:i] = b[1:i] AND (
    a[i + 2:] = b[i + 2:] OR a[i + 2:] = b[i + 1:] OR a[i + 1:] = b[i + 2:]
    OR (a[i + 1] = b[i + 2] AND a[i + 2] = b[i + 1] AND a[i + 3:] = b[i + 3:])))
)
SELECT country,
       (SELECT count(*) FROM lost WHERE lost.country = t.country) AS customers,
       coalesce((SELECT sum(lines) FROM lost JOIN n USING (customerid) WHERE lost.country = t.country), 0)::BIGINT AS lost_lines,
       coalesce((SELECT sum(units) FROM lost JOIN n USING (customerid) WHERE lost.country = t.country), 0)::BIGINT AS lost_units,
       (SELECT arg_min(name, (edits, name)) FROM m WHERE m.country = t.country) AS probable_country
FROM t
