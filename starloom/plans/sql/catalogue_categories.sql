-- needs: clean_product_feed
WITH cat AS (
  SELECT stockcode, description, unitprice FROM clean_product_feed
  QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY feed_date DESC) = 1
), c AS (
  SELECT *,
         CASE WHEN regexp_matches(stockcode, '[A-Za-z0-9]{6,}') THEN substring(stockcode, 1, 5)
              ELSE substring(stockcode, 1, length(stockcode) - 1) END AS product_code,
         string_split(description, ' ') AS words
  FROM cat
), fam AS (
  SELECT product_code, count(*) AS members, min(words) AS smallest FROM c GROUP BY product_code
), pos AS (
  SELECT product_code, members, unnest(smallest) AS word, generate_subscripts(smallest, 1) AS pos
  FROM fam
), firstpos AS (
  SELECT product_code, members, word, min(pos) AS pos FROM pos GROUP BY product_code, members, word
), shared AS (
  SELECT f.* FROM firstpos f
  WHERE (SELECT count(*) FROM c WHERE c.product_code = f.product_code
                                  AND list_contains(c.words, f.word)) = f.members
), joined AS (
  SELECT product_code, trim(string_agg(word, ' ' ORDER BY pos), ' ') AS common
  FROM shared GROUP BY product_code
)
SELECT c.stockcode, c.description, c.unitprice, c.product_code,
       coalesce(nullif(j.common, ''), c.description) AS product_category,
       nullif(j.common, '') AS common_words, f.members
FROM c LEFT JOIN joined j USING (product_code) JOIN fam f USING (product_code)
