SELECT list_id, row_no,
       row_number() OVER (PARTITION BY list_id ORDER BY row_no) AS from_start,
       row_number() OVER (PARTITION BY list_id ORDER BY row_no DESC) AS from_end,
       person_name, medicine, next_date, total_amount, cz_date
FROM longterm_list
QUALIFY from_start <= 10 OR from_end <= 5
