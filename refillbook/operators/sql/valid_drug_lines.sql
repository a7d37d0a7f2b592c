-- uses: prescriptions
SELECT file_id, sh_line, is_daily, line_no AS iy_line,
       $code(f[3]) AS drug_code, $amount(f[4]) AS amount
FROM claim_records JOIN prescriptions USING (file_id, sh_line)
WHERE record_type = 'IY' AND drug_code IS NOT NULL AND amount IS NOT NULL
