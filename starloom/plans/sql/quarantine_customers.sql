-- needs: country_keys
WITH t AS (
  SELECT feed_date, customerid, country,
         nullif(trim(customerid, ' '), '') AS id_t, nullif(trim(country, ' '), '') AS country_t
  FROM customer_feed
), best AS (
  SELECT feed_date, id_t, max(country_t) AS best FROM t
  WHERE id_t IS NOT NULL AND country_t IS NOT NULL GROUP BY feed_date, id_t
), r AS (
  SELECT t.*, b.best,
    CASE
      WHEN t.id_t IS NULL THEN 'missing_id'
      WHEN t.country_t IS NULL THEN 'missing_country'
      WHEN t.country_t < b.best THEN 'lost_to_greater_country'
      WHEN NOT EXISTS (SELECT 1 FROM country_keys k WHERE k.country =
             CASE b.best WHEN 'EIRE' THEN 'Ireland' WHEN 'USA' THEN 'United States'
                         WHEN 'RSA' THEN 'South Africa' ELSE b.best END) THEN 'unknown_country'
    END AS reason
  FROM t LEFT JOIN best b ON b.feed_date = t.feed_date AND b.id_t = t.id_t
)
SELECT feed_date, customerid, country, reason, count(*) AS rows
FROM r WHERE reason IS NOT NULL GROUP BY feed_date, customerid, country, reason
