-- Per input: rows, distinct whole rows and rows lacking the first column.
SELECT 'payment_certificates' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_certificates) d) AS distinct_rows,
    count(*) FILTER (WHERE cert_id IS NULL) AS null_first_column
FROM payment_certificates
UNION ALL
SELECT 'line_allocations' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM line_allocations) d) AS distinct_rows,
    count(*) FILTER (WHERE cert_id IS NULL) AS null_first_column
FROM line_allocations
UNION ALL
SELECT 'status_history' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM status_history) d) AS distinct_rows,
    count(*) FILTER (WHERE cert_id IS NULL) AS null_first_column
FROM status_history
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices) d) AS distinct_rows,
    count(*) FILTER (WHERE invoice_id IS NULL) AS null_first_column
FROM invoices
UNION ALL
SELECT 'ap_documents' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM ap_documents) d) AS distinct_rows,
    count(*) FILTER (WHERE ap_doc_id IS NULL) AS null_first_column
FROM ap_documents
UNION ALL
SELECT 'statuses' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM statuses) d) AS distinct_rows,
    count(*) FILTER (WHERE status_id IS NULL) AS null_first_column
FROM statuses
UNION ALL
SELECT 'subcontracts' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM subcontracts) d) AS distinct_rows,
    count(*) FILTER (WHERE subcontract_id IS NULL) AS null_first_column
FROM subcontracts
UNION ALL
SELECT 'consolidated_subcontracts' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM consolidated_subcontracts) d) AS distinct_rows,
    count(*) FILTER (WHERE consolidated_id IS NULL) AS null_first_column
FROM consolidated_subcontracts
UNION ALL
SELECT 'legal_entities' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM legal_entities) d) AS distinct_rows,
    count(*) FILTER (WHERE tax_id IS NULL) AS null_first_column
FROM legal_entities
UNION ALL
SELECT 'purchasing_units' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM purchasing_units) d) AS distinct_rows,
    count(*) FILTER (WHERE unit_id IS NULL) AS null_first_column
FROM purchasing_units
UNION ALL
SELECT 'projects' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM projects) d) AS distinct_rows,
    count(*) FILTER (WHERE project_code IS NULL) AS null_first_column
FROM projects
UNION ALL
SELECT 'provision_ledger' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM provision_ledger) d) AS distinct_rows,
    count(*) FILTER (WHERE company_id IS NULL) AS null_first_column
FROM provision_ledger
