-- Projects of companies 0201, 0202 and 0206, compared in key form.
SELECT * FROM projects WHERE lower(rtrim(company_id)) IN ('0201', '0202', '0206')
