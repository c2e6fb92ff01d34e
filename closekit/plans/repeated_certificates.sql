-- Certificates after one of equal subcontract, amount and currency within ten days, with the latest such one.
WITH certs AS (
    SELECT c.*, lower(rtrim(c.currency)) AS unit FROM payment_certificates c
    WHERE EXISTS (SELECT 1 FROM statuses s WHERE s.status_id = c.status_id AND lower(rtrim(s.status_label)) IN
        ('estadopago aprobado', 'estadopago porasociar', 'estadopago asociado factura', 'estadopago pagado')))
SELECT a.cert_id, arg_max(b.cert_id, (b.created_at, b.cert_id)) AS earlier_cert_id, a.subcontract_id, count(*) AS earlier_certificates,
    coalesce(arg_max(coalesce(b.invoice_id, -1), (b.created_at, b.cert_id)) = a.invoice_id, false) AS same_invoice,
    a.amount::DECIMAL(20,2) * a.fx_rate::DECIMAL(14,4) AS amount_local
FROM certs a JOIN certs b ON a.subcontract_id = b.subcontract_id AND a.amount = b.amount AND a.unit IS NOT DISTINCT FROM b.unit
    AND (b.created_at, b.cert_id) < (a.created_at, a.cert_id) AND b.created_at >= a.created_at - INTERVAL 240 HOUR
GROUP BY a.cert_id, a.subcontract_id, a.invoice_id, a.amount, a.fx_rate
