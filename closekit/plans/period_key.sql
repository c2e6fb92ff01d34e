-- Creation period of every certificate and issue period of its invoice.
SELECT c.cert_id, strftime(c.created_at, '%Y%m') AS created_period, strftime(i.issued_at, '%Y%m') AS invoice_period
FROM payment_certificates c
LEFT JOIN invoices i ON i.invoice_id = c.invoice_id
