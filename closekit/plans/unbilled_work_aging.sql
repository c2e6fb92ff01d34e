-- Certificates of the close month and before that no invoice had billed by its end, by project and creation month.
WITH open_certs AS (
    SELECT DISTINCT c.cert_id, c.created_at, rtrim(p.company_id) AS company_id, rtrim(p.project_code) AS project_code,
        coalesce(c.amount::DECIMAL(20,2) * c.fx_rate::DECIMAL(14,4), 0) AS amount_local
    FROM payment_certificates c
    JOIN statuses s ON s.status_id = c.status_id AND lower(rtrim(s.status_label)) IN
        ('estadopago aprobado', 'estadopago porasociar', 'estadopago asociado factura', 'estadopago pagado')
    JOIN subcontracts sc ON sc.subcontract_id = c.subcontract_id
    JOIN purchasing_units u ON u.unit_id = sc.unit_id
    JOIN projects p ON lower(rtrim(p.project_code)) = lower(rtrim(u.project_code))
        AND lower(rtrim(p.company_id)) IN ('0201', '0202', '0206')
    WHERE strftime(c.created_at, '%Y%m') <= '201912'
      AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = c.invoice_id AND strftime(i.issued_at, '%Y%m') <= '201912'))
SELECT company_id, project_code, strftime(created_at, '%Y%m') AS created_period,
    datediff('month', created_at, TIMESTAMP '2019-12-01') AS age_months, count(*) AS certificates, sum(amount_local) AS amount_local
FROM open_certs
GROUP BY ALL
