-- Withheld, returned and outstanding retention of every subcontract in local currency.
SELECT subcontract_id,
    CAST(CAST(retention_withheld AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) AS withheld_local,
    CAST(CAST(retention_returned AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) AS returned_local,
    CAST(CAST(CAST(retention_withheld AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) - CAST(CAST(retention_returned AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) AS DECIMAL(32, 6)) AS balance
FROM subcontracts
