-- uses: daily_chain, dispensed
WITH sheets AS (
    (SELECT *, 'list' AS origin FROM longterm_list
     QUALIFY list_id = max(list_id) OVER (PARTITION BY pharmacy_id))
    UNION ALL BY NAME
    SELECT n.*, pharmacy_id, 'claims' AS origin, '' AS mark, '' AS mark2, '' AS standard
    FROM daily_chain n JOIN dispensed USING (file_id, cz_line, iy_line)
)
SELECT pharmacy_id,
       row_number() OVER (
           PARTITION BY pharmacy_id
           ORDER BY $slash_date(next_date), person_name, row_no, file_id, cz_line, iy_line
       ) AS sheet_row,
       origin, person_name, mark, hospital, medicine, next_date, total_amount, mark2, exp_date,
       standard, cz_date
FROM sheets
