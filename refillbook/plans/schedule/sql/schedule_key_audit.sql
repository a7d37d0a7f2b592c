-- uses: schedule_rows
SELECT file_id, cz_line, iy_line, key_text AS table_key, next_text AS next_date,
       CASE WHEN key_text IS NULL THEN 'no_key'
            WHEN EXISTS (FROM schedule_store s
                         WHERE s.table_key = key_text AND s.next_date = next_text) THEN 'stored'
            WHEN EXISTS (FROM schedule_store s WHERE s.table_key = key_text) THEN 'moved'
            WHEN EXISTS (FROM schedule_store s
                         WHERE s.person_name = r.person_name AND s.cz_date = cz_text) THEN 'hidden'
            ELSE 'new'
       END AS store_status
FROM schedule_rows r
