-- Each invoice with the local amounts it bills and its certificates certify, VAT left out.
WITH sides AS (
    SELECT i.invoice_id,
        (SELECT count(*) FROM payment_certificates c WHERE c.invoice_id = i.invoice_id) AS certificates,
        (SELECT CASE WHEN count(*) = count(c.fx_rate) THEN coalesce(sum(c.amount::DECIMAL(20,2) * c.fx_rate::DECIMAL(14,4)), 0) END
         FROM payment_certificates c WHERE c.invoice_id = i.invoice_id) AS certified,
        (SELECT count(*) FROM invoice_lines l WHERE l.invoice_id = i.invoice_id) AS lines,
        (SELECT CASE WHEN count(*) = count(l.fx_rate) THEN coalesce(sum(l.net_amount::DECIMAL(20,2) * l.fx_rate::DECIMAL(14,4)), 0) END
         FROM (SELECT DISTINCT * FROM invoice_lines) l WHERE l.invoice_id = i.invoice_id) AS billed
    FROM invoices i)
SELECT invoice_id, certificates, certified, billed, billed - certified AS difference,
    CASE WHEN certificates = 0 THEN 'no certificate'
         WHEN lines = 0 THEN 'no lines'
         WHEN billed - certified IS NULL THEN 'unknown'
         WHEN round(billed - certified) = 0 THEN 'agrees'
         WHEN billed > certified THEN 'overbilled'
         ELSE 'underbilled' END AS result
FROM sides
