-- Certificates whose dated invoice carries a different month.
SELECT c.cert_id, strftime(c.created_at, '%Y%m') AS created_period, strftime(i.issued_at, '%Y%m') AS invoice_period
FROM payment_certificates c JOIN invoices i ON i.invoice_id = c.invoice_id
WHERE i.issued_at IS NOT NULL AND strftime(c.created_at, '%Y%m') <> strftime(i.issued_at, '%Y%m')
