-- Allocation rows with a cost center other than 05154.
SELECT * FROM line_allocations WHERE cost_center IS NOT NULL AND lower(rtrim(cost_center)) <> '05154'
