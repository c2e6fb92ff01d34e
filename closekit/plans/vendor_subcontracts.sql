-- Every originating record with each subcontract that refers to it.
SELECT v.consolidated_id, v.vendor_name, s.subcontract_id
FROM consolidated_subcontracts v LEFT JOIN subcontracts s ON s.consolidated_id = v.consolidated_id
