-- Creation and approval dates of every certificate.
SELECT cert_id, CAST(created_at AS DATE) AS created_on, CAST(approved_at AS DATE) AS approved_on
FROM payment_certificates
