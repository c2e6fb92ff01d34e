-- Certificates whose current status label is an accrual label in key form.
SELECT c.cert_id, c.status_id, s.status_label
FROM payment_certificates c JOIN statuses s ON s.status_id = c.status_id
WHERE lower(rtrim(s.status_label)) IN ('estadopago aprobado', 'estadopago porasociar', 'estadopago asociado factura', 'estadopago pagado')
