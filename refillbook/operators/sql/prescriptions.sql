-- uses: receipts
SELECT r.*, sh_line, f[3] AS form_class, coalesce(f[3] IN ('1', '3'), false) AS is_daily
FROM claim_records JOIN receipts r USING (file_id, re_line)
WHERE record_type = 'SH'
