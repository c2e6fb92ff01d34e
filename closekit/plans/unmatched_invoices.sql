-- Invoices named by at least one certificate with no type-D AP document
-- whose reference matches the folio.
SELECT i.invoice_id, i.folio,
    EXISTS (SELECT 1 FROM ap_documents a
            WHERE lower(rtrim(a.company_id || '-' || a.ref_number)) = lower(rtrim(i.folio))) AS any_document,
    (SELECT count(*) FROM payment_certificates c WHERE c.invoice_id = i.invoice_id) AS certificates
FROM invoices i
WHERE EXISTS (SELECT 1 FROM payment_certificates c WHERE c.invoice_id = i.invoice_id)
  AND NOT EXISTS (SELECT 1 FROM ap_documents a
                  WHERE lower(rtrim(a.company_id || '-' || a.ref_number)) = lower(rtrim(i.folio))
                    AND lower(rtrim(a.doc_type)) = 'd')
