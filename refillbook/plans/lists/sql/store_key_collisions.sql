-- uses: list_items
SELECT table_key, next_date,
       count(DISTINCT (cz_date, person_name, hospital, medicine, total_amount)) AS variants,
       count(*) AS row_count,
       max(list_id) AS winner_list_id,
       last(row_no ORDER BY list_id, row_no) AS winner_row_no
FROM list_items
GROUP BY table_key, next_date
HAVING variants > 1
