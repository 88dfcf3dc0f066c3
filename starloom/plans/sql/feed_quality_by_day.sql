-- needs: clean_customer_feed, clean_product_feed
SELECT 'customers' AS feed, r.feed_date, r.raw_rows, coalesce(k.kept_rows, 0) AS kept_rows
FROM (SELECT feed_date, count(*) AS raw_rows FROM customer_feed GROUP BY feed_date) r
LEFT JOIN (SELECT feed_date, count(*) AS kept_rows FROM clean_customer_feed GROUP BY feed_date) k
  USING (feed_date)
UNION ALL
SELECT 'products', r.feed_date, r.raw_rows, coalesce(k.kept_rows, 0)
FROM (SELECT feed_date, count(*) AS raw_rows FROM product_feed GROUP BY feed_date) r
LEFT JOIN (SELECT feed_date, count(*) AS kept_rows FROM clean_product_feed GROUP BY feed_date) k
  USING (feed_date)
