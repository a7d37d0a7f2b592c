-- uses: schedule_rows
SELECT file_id, cz_line, iy_line, person_name, hospital, medicine,
       cz_text AS cz_date, next_text AS next_date, exp_text AS exp_date, total_amount
FROM schedule_rows
WHERE NOT contains(coalesce(hospital, ''), '霧楡会')
  AND NOT EXISTS (FROM schedule_store s WHERE s.cz_date = cz_text)
