-- uses: prescriptions
SELECT p.*, line_no AS cz_line, $era_date(f[4]) AS cz_date, $days(f[6]) AS days
FROM claim_records JOIN prescriptions p USING (file_id, sh_line)
WHERE record_type = 'CZ' AND cz_date IS NOT NULL AND days IS NOT NULL
