-- After the whole stream, the invoices with a matching AP document.
SELECT i.invoice_id, i.folio, i.issued_at
FROM invoices i
WHERE EXISTS (SELECT 1 FROM ap_documents a WHERE lower(rtrim(a.company_id || '-' || a.ref_number)) = lower(rtrim(i.folio)))
