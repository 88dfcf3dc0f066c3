-- needs: basket_pairs
SELECT stockcode_a, stockcode_b, invoices, invoices / n AS support, invoices * n / (ka * kb) AS lift FROM basket_pairs
