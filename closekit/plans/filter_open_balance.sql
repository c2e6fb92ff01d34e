-- Subcontracts whose retention balance in local currency is non-NULL and non-zero.
SELECT subcontract_id,
    CAST(CAST(retention_withheld AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) AS withheld_local,
    CAST(CAST(retention_returned AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) AS returned_local
FROM subcontracts
WHERE CAST(CAST(retention_withheld AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) - CAST(CAST(retention_returned AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) <> 0
