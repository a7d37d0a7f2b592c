-- uses: schedule_rows, submissions
SELECT file_id, cz_line, iy_line, month_start, person_name, hospital, medicine,
       cz_date, next_date, exp_date, total_amount
FROM schedule_rows ANTI JOIN (FROM submissions WHERE is_superseded) USING (file_id, re_line)
