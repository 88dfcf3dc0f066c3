-- Raw product rows with their cleaned values and the first failed rule.
SELECT *,
  CASE
    WHEN stockcode IS NULL OR description IS NULL OR unitprice IS NULL THEN 'missing_field'
    WHEN NOT regexp_matches(trim(stockcode, ' '), '[0-9]{5}') THEN 'bad_code'
    WHEN NOT (regexp_matches(description, '[A-Z0-9]') AND NOT regexp_matches(description, '[a-z]'))
      THEN 'bad_description'
    WHEN NOT regexp_full_match(trim(unitprice, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         OR TRY_CAST(trim(unitprice, ' ') AS DECIMAL(18,4)) IS NULL THEN 'bad_price'
    WHEN TRY_CAST(trim(unitprice, ' ') AS DECIMAL(18,4)) <= 0 THEN 'non_positive_price'
  END AS reason,
  regexp_full_match(trim(stockcode, ' '), '[0-9]{5}[A-Z]?') AS strict_code,
  trim(stockcode, ' ') AS code_t,
  trim(replace(description, '"', ''), ' ') AS description_t,
  TRY_CAST(trim(unitprice, ' ') AS DECIMAL(18,4)) AS price_t
FROM product_feed
