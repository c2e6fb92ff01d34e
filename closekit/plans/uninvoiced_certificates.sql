-- Certificates in an accrual status created from 201801 to 202002 whose
-- invoice_id is NULL or names no invoice.
SELECT c.cert_id, c.subcontract_id,
    strftime(c.created_at, '%Y%m') AS created_period,
    CASE WHEN c.invoice_id IS NULL THEN 'no invoice' ELSE 'unknown invoice' END AS missing,
    CAST(CAST(c.amount AS DECIMAL(38, 2)) * c.fx_rate AS DECIMAL(31, 6)) AS amount_local
FROM payment_certificates c
JOIN statuses s ON s.status_id = c.status_id
WHERE lower(rtrim(s.status_label)) IN ('estadopago aprobado', 'estadopago porasociar', 'estadopago asociado factura', 'estadopago pagado')
  AND strftime(c.created_at, '%Y%m') BETWEEN '201801' AND '202002'
  AND (c.invoice_id IS NULL OR NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = c.invoice_id))
