-- Unmatched invoices with every unclaimed type-D reference at an edit distance of one.
WITH documents AS (
    SELECT lower(rtrim(company_id || '-' || ref_number)) AS reference, count(*) AS documents
    FROM ap_documents WHERE lower(rtrim(doc_type)) = 'd' AND ref_number IS NOT NULL AND company_id IS NOT NULL
    GROUP BY 1),
wrong AS (
    SELECT DISTINCT i.invoice_id, i.folio, lower(rtrim(i.folio)) AS wrong
    FROM invoices i
    WHERE EXISTS (SELECT 1 FROM payment_certificates c WHERE c.invoice_id = i.invoice_id)
      AND NOT EXISTS (SELECT 1 FROM documents d WHERE d.reference = lower(rtrim(i.folio)))),
pairs AS (
    SELECT w.invoice_id, w.folio, d.reference, d.documents
    FROM wrong w JOIN documents d ON abs(length(w.wrong) - length(d.reference)) <= 1 AND levenshtein(w.wrong, d.reference) = 1
    WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE lower(rtrim(i.folio)) = d.reference))
SELECT *, count(*) OVER (PARTITION BY invoice_id) = 1 AND count(*) OVER (PARTITION BY reference) = 1 AS only_match
FROM pairs
