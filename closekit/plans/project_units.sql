-- Purchasing units with the project of their code.
SELECT u.unit_id, p.project_code, p.project_name, p.company_id
FROM purchasing_units u JOIN projects p ON lower(rtrim(p.project_code)) = lower(rtrim(u.project_code))
