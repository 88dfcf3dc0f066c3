-- needs: catalogue_categories
SELECT product_code, any_value(members) AS members, any_value(common_words) AS common_words
FROM catalogue_categories GROUP BY product_code
