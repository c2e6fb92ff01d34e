-- Subcontracts resolved to legal entity, unit, project, company and vendor.
SELECT s.subcontract_id, le.legal_name, s.unit_id, p.project_code, p.project_name, p.company_id, v.vendor_name
FROM subcontracts s
JOIN legal_entities le ON lower(rtrim(le.tax_id)) = lower(rtrim(s.buyer_tax_id))
JOIN purchasing_units u ON u.unit_id = s.unit_id
JOIN projects p ON lower(rtrim(p.project_code)) = lower(rtrim(u.project_code))
JOIN consolidated_subcontracts v ON v.consolidated_id = s.consolidated_id
