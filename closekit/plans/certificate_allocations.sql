-- Each certificate with each of its allocation rows, keeping certificates without any.
SELECT c.cert_id, c.invoice_id, la.line_id, la.cost_center, la.share_pct, la.line_amount
FROM payment_certificates c LEFT JOIN line_allocations la ON la.cert_id = c.cert_id
