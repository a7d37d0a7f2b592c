-- uses: receipts
SELECT file_id, re_line,
       row_number() OVER claim AS submission,
       lag(file_id) OVER claim AS previous_file_id,
       lag(re_line) OVER claim AS previous_line_no,
       lead(file_id) OVER claim IS NOT NULL AS is_superseded
FROM receipts
WHERE claim_month || person_name || birth || hospital_code IS NOT NULL
WINDOW claim AS (PARTITION BY pharmacy_id, claim_month, person_name, birth, hospital_code
                 ORDER BY received_at, file_id, re_line)
