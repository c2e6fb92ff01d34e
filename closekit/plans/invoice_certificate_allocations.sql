-- Invoices, their certificates and the certificates' allocations, keeping
-- invoices without certificates and certificates without allocations.
SELECT i.invoice_id, i.folio, i.issued_at, c.cert_id, c.cert_number, c.status_id, c.created_at,
    c.amount, c.fx_rate, la.line_id, la.cost_center
FROM invoices i
LEFT JOIN (payment_certificates c LEFT JOIN line_allocations la ON la.cert_id = c.cert_id)
  ON c.invoice_id = i.invoice_id
