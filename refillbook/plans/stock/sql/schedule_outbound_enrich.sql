-- uses: schedule_rows, outbound_latest_snapshot
SELECT file_id, cz_line, iy_line, person_name, medicine, cz_date, next_date, total_amount,
       standard, yj_code, count(row_no) AS match_count
FROM schedule_rows
LEFT JOIN outbound_latest_snapshot USING (pharmacy_id, cz_date, total_amount, medicine)
GROUP BY ALL
