-- Certificates with has_vat = 1.
SELECT cert_id, has_vat FROM payment_certificates WHERE has_vat = 1
