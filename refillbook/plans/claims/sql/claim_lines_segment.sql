-- uses: prescriptions
SELECT c.file_id, line_no, record_type,
       count(*) FILTER (record_type = 'RE')
           OVER (PARTITION BY c.file_id ORDER BY line_no) AS receipt_seq,
       count(*) FILTER (record_type = 'SH')
           OVER (PARTITION BY c.file_id, c.re_line ORDER BY line_no) AS prescription_seq,
       r.receipt_no, r.person_name, r.hospital, form_class
FROM claim_records c
JOIN receipts r ON r.file_id = c.file_id AND r.re_line = c.re_line
LEFT JOIN prescriptions p ON p.file_id = c.file_id AND p.sh_line = c.sh_line
