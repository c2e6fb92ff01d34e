-- Certificates whose current status has no history row, with the number of
-- history rows they have in any status.
SELECT c.cert_id, c.status_id,
    (SELECT count(*) FROM status_history h WHERE h.cert_id = c.cert_id) AS history_rows
FROM payment_certificates c
WHERE NOT EXISTS (SELECT 1 FROM status_history h WHERE h.cert_id = c.cert_id AND h.status_id = c.status_id)
