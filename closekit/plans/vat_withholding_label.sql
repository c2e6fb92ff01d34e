-- 'SI' when the subcontract's flag is '0' in key form, else 'NO'.
SELECT subcontract_id, CASE WHEN lower(rtrim(vat_withholding_flag)) = '0' THEN 'SI' ELSE 'NO' END AS withholds_vat
FROM subcontracts
