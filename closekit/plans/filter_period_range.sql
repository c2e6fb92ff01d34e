-- Certificates created from 201801 to 202002.
SELECT cert_id, strftime(created_at, '%Y%m') AS created_period
FROM payment_certificates
WHERE strftime(created_at, '%Y%m') BETWEEN '201801' AND '202002'
