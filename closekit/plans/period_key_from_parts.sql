-- Creation period from year and month parts; always equal to yyyyMM.
SELECT cert_id,
    lpad(CAST(year(created_at) AS VARCHAR), 4, '0') || lpad(CAST(month(created_at) AS VARCHAR), 2, '0') AS period_from_parts,
    lpad(CAST(year(created_at) AS VARCHAR), 4, '0') || lpad(CAST(month(created_at) AS VARCHAR), 2, '0')
        = strftime(created_at, '%Y%m') AS same_as_period
FROM payment_certificates
