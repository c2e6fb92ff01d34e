-- Certificates whose current status appears in their own history.
SELECT c.cert_id, c.status_id
FROM payment_certificates c
WHERE EXISTS (SELECT 1 FROM status_history h WHERE h.cert_id = c.cert_id AND h.status_id = c.status_id)
