-- needs: country_keys
WITH t AS (
  SELECT feed_date,
         nullif(trim(customerid, ' '), '') AS customerid,
         nullif(trim(country, ' '), '') AS country
  FROM customer_feed
), best AS (
  SELECT feed_date, customerid, max(country) AS country
  FROM t WHERE customerid IS NOT NULL AND country IS NOT NULL
  GROUP BY feed_date, customerid
)
SELECT b.feed_date, b.customerid, k.country, k.country_code, k.region
FROM best b JOIN country_keys k
  ON k.country = CASE b.country WHEN 'EIRE' THEN 'Ireland' WHEN 'USA' THEN 'United States'
                                WHEN 'RSA' THEN 'South Africa' ELSE b.country END
