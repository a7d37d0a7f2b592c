-- uses: dispensed
WITH used AS (SELECT file_id, unnest([cz_line, iy_line]) AS line_no FROM dispensed)
SELECT file_id, line_no, record_type,
       CASE WHEN re_line IS NULL THEN 'outside_receipt'
            WHEN sh_line IS NULL THEN 'outside_prescription'
            WHEN record_type = 'CZ' AND $era_date(f[4]) IS NULL THEN 'bad_date'
            WHEN record_type = 'CZ' AND $days(f[6]) IS NULL THEN 'bad_days'
            WHEN record_type = 'IY' AND $code(f[3]) IS NULL THEN 'bad_code'
            WHEN record_type = 'IY' AND $amount(f[4]) IS NULL THEN 'bad_amount'
            ELSE 'no_partner'
       END AS reason,
       line_text
FROM claim_records ANTI JOIN used USING (file_id, line_no)
WHERE record_type IN ('CZ', 'IY')
