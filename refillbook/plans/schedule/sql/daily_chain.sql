-- uses: schedule_rows, store_load_batch
SELECT file_id, cz_line, iy_line, person_name, hospital, medicine,
       cz_text AS cz_date, next_text AS next_date, exp_text AS exp_date, amount_text AS total_amount
FROM schedule_rows r
WHERE NOT contains(coalesce(hospital, ''), '架空台クリニック')
  AND NOT EXISTS (
      FROM store_load_batch s WHERE s.person_name = r.person_name AND s.cz_date = cz_text)
