-- Open retention balances by company and month of the subcontract's expected end.
WITH open_subcontracts AS (
    SELECT DISTINCT rtrim(p.company_id) AS company_id, s.subcontract_id,
        (s.retention_withheld - s.retention_returned)::DECIMAL(20,2) * s.fx_rate::DECIMAL(14,4) AS balance
    FROM subcontracts s
    JOIN legal_entities e ON lower(rtrim(e.tax_id)) = lower(rtrim(s.buyer_tax_id))
    JOIN purchasing_units u ON u.unit_id = s.unit_id
    JOIN projects p ON lower(rtrim(p.project_code)) = lower(rtrim(u.project_code)) AND lower(rtrim(p.company_id)) IN ('0201', '0202', '0206')
    JOIN consolidated_subcontracts v ON v.consolidated_id = s.consolidated_id
    JOIN statuses d ON d.status_id = s.status_id
    WHERE balance != 0 AND EXISTS (
        SELECT 1 FROM payment_certificates c JOIN statuses k ON k.status_id = c.status_id
        WHERE c.subcontract_id = s.subcontract_id AND c.created_at < TIMESTAMP '2020-02-01' AND lower(rtrim(k.status_label)) IN
            ('estadopago aprobado', 'estadopago asociado factura', 'estadopago espera aprobacion', 'estadopago pagado',
             'estadopago porasociar', 'en proceso de pago')))
SELECT company_id, strftime(t.end_date, '%Y%m') AS release_period, count(*) AS subcontracts, sum(balance) AS balance_total
FROM open_subcontracts o LEFT JOIN (SELECT DISTINCT * FROM subcontract_terms) t USING (subcontract_id)
GROUP BY ALL
