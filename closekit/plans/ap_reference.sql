-- The invoice reference of every AP document; NULL when a part is NULL.
SELECT ap_doc_id, company_id || '-' || ref_number AS reference
FROM ap_documents
