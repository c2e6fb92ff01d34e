-- Per reference between the close inputs: child rows with a non-NULL
-- reference, and those finding no target.
SELECT 'payment_certificates.subcontract_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subcontracts t WHERE t.subcontract_id = x.subcontract_id)) AS orphan_rows
FROM payment_certificates x WHERE x.subcontract_id IS NOT NULL
UNION ALL
SELECT 'payment_certificates.invoice_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM invoices t WHERE t.invoice_id = x.invoice_id)) AS orphan_rows
FROM payment_certificates x WHERE x.invoice_id IS NOT NULL
UNION ALL
SELECT 'payment_certificates.status_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM statuses t WHERE t.status_id = x.status_id)) AS orphan_rows
FROM payment_certificates x WHERE x.status_id IS NOT NULL
UNION ALL
SELECT 'line_allocations.cert_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM payment_certificates t WHERE t.cert_id = x.cert_id)) AS orphan_rows
FROM line_allocations x WHERE x.cert_id IS NOT NULL
UNION ALL
SELECT 'status_history.cert_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM payment_certificates t WHERE t.cert_id = x.cert_id)) AS orphan_rows
FROM status_history x WHERE x.cert_id IS NOT NULL
UNION ALL
SELECT 'subcontracts.consolidated_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM consolidated_subcontracts t WHERE t.consolidated_id = x.consolidated_id)) AS orphan_rows
FROM subcontracts x WHERE x.consolidated_id IS NOT NULL
UNION ALL
SELECT 'subcontracts.unit_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM purchasing_units t WHERE t.unit_id = x.unit_id)) AS orphan_rows
FROM subcontracts x WHERE x.unit_id IS NOT NULL
UNION ALL
SELECT 'subcontracts.status_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM statuses t WHERE t.status_id = x.status_id)) AS orphan_rows
FROM subcontracts x WHERE x.status_id IS NOT NULL
UNION ALL
SELECT 'subcontracts.buyer_tax_id' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM legal_entities t WHERE lower(rtrim(t.tax_id)) = lower(rtrim(x.buyer_tax_id)))) AS orphan_rows
FROM subcontracts x WHERE x.buyer_tax_id IS NOT NULL
UNION ALL
SELECT 'purchasing_units.project_code' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM projects t WHERE lower(rtrim(t.project_code)) = lower(rtrim(x.project_code)))) AS orphan_rows
FROM purchasing_units x WHERE x.project_code IS NOT NULL
UNION ALL
SELECT 'invoices.folio' AS reference, count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ap_documents t
                                       WHERE lower(rtrim(t.company_id || '-' || t.ref_number)) = lower(rtrim(x.folio)))) AS orphan_rows
FROM invoices x WHERE x.folio IS NOT NULL
