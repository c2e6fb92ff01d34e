-- Each certificate with its invoice's month and how the two months relate.
SELECT c.cert_id, c.invoice_id, strftime(c.created_at, '%Y%m') AS created_period, strftime(i.issued_at, '%Y%m') AS invoice_period,
    CASE WHEN c.invoice_id IS NULL THEN 'not invoiced'
         WHEN i.invoice_id IS NULL THEN 'awaiting invoice'
         WHEN i.issued_at IS NULL THEN 'undated'
         WHEN date_trunc('month', i.issued_at) = date_trunc('month', c.created_at) THEN 'same month'
         ELSE 'other month' END AS state,
    c.amount::DECIMAL(20,2) * c.fx_rate::DECIMAL(14,4) AS amount_local
FROM payment_certificates c LEFT JOIN (SELECT DISTINCT * FROM invoices) i USING (invoice_id)
