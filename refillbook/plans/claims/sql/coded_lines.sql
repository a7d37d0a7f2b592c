-- uses: claim_records
SELECT file_id, pharmacy_id, $code(f[3]) AS drug_code
FROM claim_records
WHERE record_type = 'IY' AND drug_code IS NOT NULL
