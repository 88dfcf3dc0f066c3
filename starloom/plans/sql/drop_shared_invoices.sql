-- needs: clean_order_feed, shared_invoice_keys
SELECT * FROM clean_order_feed
WHERE invoiceno IS NULL OR invoiceno NOT IN (SELECT invoiceno FROM shared_invoice_keys WHERE invoiceno IS NOT NULL)
