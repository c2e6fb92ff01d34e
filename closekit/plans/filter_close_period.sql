-- Certificates created in 201912.
SELECT cert_id, CAST(created_at AS DATE) AS created_on
FROM payment_certificates
WHERE strftime(created_at, '%Y%m') = '201912'
