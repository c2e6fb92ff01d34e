-- Each certificate's own status label and its subcontract's status description.
SELECT c.cert_id, c.subcontract_id, cs.status_label AS cert_status_label, ss.status_description AS subcontract_status_description
FROM payment_certificates c
JOIN subcontracts s ON s.subcontract_id = c.subcontract_id
JOIN statuses cs ON cs.status_id = c.status_id
JOIN statuses ss ON ss.status_id = s.status_id
