-- Every certificate amount times its own rate.
SELECT cert_id, CAST(CAST(amount AS DECIMAL(38, 2)) * fx_rate AS DECIMAL(31, 6)) AS amount_local
FROM payment_certificates
