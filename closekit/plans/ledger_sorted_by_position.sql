-- The ledger sorted by its second column, NULLs first.
SELECT * FROM provision_ledger ORDER BY 2 ASC NULLS FIRST
