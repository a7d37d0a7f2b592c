-- uses: claim_records
SELECT file_id, re_line, pharmacy_id, payer, received_at,
       f[2] AS receipt_no, f[4] AS claim_month, f[5] AS person_name, f[6] AS sex, f[7] AS birth,
       f[12] AS hospital_code, f[13] AS hospital
FROM claim_records
WHERE record_type = 'RE'
