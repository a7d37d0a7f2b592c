-- uses: schedule_rows
SELECT file_id, cz_line, iy_line, person_name, hospital, medicine,
       cz_date, next_date, exp_date, total_amount
FROM schedule_rows
