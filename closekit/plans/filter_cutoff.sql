-- Certificates created on or before 2020-01-31.
SELECT cert_id, created_at FROM payment_certificates WHERE CAST(created_at AS DATE) <= DATE '2020-01-31'
