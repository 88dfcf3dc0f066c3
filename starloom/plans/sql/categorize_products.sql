-- needs: catalogue_categories
SELECT stockcode, description, unitprice, product_code, product_category FROM catalogue_categories
