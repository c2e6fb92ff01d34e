-- One row per distinct (company, reference, posting period), showing company
-- and reference only.
SELECT company_id, ref_number
FROM (SELECT DISTINCT company_id, ref_number, posting_period FROM ap_documents) g
