-- uses: schedule_rows
WITH picked AS (
    FROM schedule_rows ORDER BY payer <> 'tokyo', file_id, cz_line, iy_line LIMIT 1 OFFSET 10
)
SELECT file_id, cz_line, iy_line, key_text AS table_key, next_text AS next_date,
       s.table_key IS NOT NULL AS is_found, s.total_amount AS stored_amount, expiry AS stored_expiry
FROM picked LEFT JOIN schedule_store s ON s.table_key = key_text AND s.next_date = next_text
