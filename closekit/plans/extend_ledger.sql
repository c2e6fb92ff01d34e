-- The ledger with three empty provision columns appended.
SELECT *, CAST(NULL AS DECIMAL(25, 0)) AS cost_provision, CAST(NULL AS DECIMAL(25, 0)) AS certificate_provision,
    CAST(NULL AS DECIMAL(25, 0)) AS retention_provision
FROM provision_ledger
