-- uses: typed_list
SELECT $slash_text(cz_day) || person_name || hospital || medicine || amount AS table_key,
       $slash_text(next_day) AS next_date, person_name, hospital, medicine, amount AS total_amount,
       $slash_text(exp_day) AS expiry, $slash_text(cz_day) AS cz_date, list_id, row_no
FROM typed_list
WHERE bad_fields = ''
