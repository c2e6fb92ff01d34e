-- Invoiced certificates by months between creation and invoice issue.
SELECT CAST((year(i.issued_at) * 12 + month(i.issued_at)) - (year(c.created_at) * 12 + month(c.created_at)) AS INTEGER) AS lag_months,
    count(*) AS certificates, CAST(sum(c.amount) AS DECIMAL(28, 2)) AS amount_total
FROM payment_certificates c JOIN invoices i ON i.invoice_id = c.invoice_id
WHERE i.issued_at IS NOT NULL
GROUP BY 1
