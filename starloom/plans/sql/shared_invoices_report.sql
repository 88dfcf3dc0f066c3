-- needs: shared_invoice_keys
SELECT invoiceno, customers, lines FROM shared_invoice_keys
