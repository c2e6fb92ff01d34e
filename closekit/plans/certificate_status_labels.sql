-- Every certificate of a known status with its label as stored.
SELECT c.cert_id, c.status_id, s.status_label
FROM payment_certificates c JOIN statuses s ON s.status_id = c.status_id
