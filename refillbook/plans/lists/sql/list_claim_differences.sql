-- uses: typed_list, schedule_rows
WITH sheets AS (FROM typed_list QUALIFY list_id = max(list_id) OVER (PARTITION BY pharmacy_id)),
compared AS (
    SELECT list_id, row_no, l.pharmacy_id, l.person_name, l.medicine, cz_day, next_day,
           count(file_id) AS claimed_rows,
           list(s.next_date) FILTER (round(s.total_amount, 2) = l.amount) AS claimed_days
    FROM sheets l
    LEFT JOIN schedule_rows s
      ON s.pharmacy_id = l.pharmacy_id AND s.person_name = l.person_name
     AND s.medicine = l.medicine AND s.cz_date = cz_day
    WHERE bad_fields = ''
    GROUP BY ALL
)
SELECT list_id, row_no, pharmacy_id, person_name, medicine, cz_day AS cz_date,
       next_day AS next_date, list_min(claimed_days) AS claimed_next_date,
       CASE WHEN claimed_rows = 0 THEN 'not_claimed'
            WHEN claimed_days IS NULL THEN 'other_amount'
            WHEN next_day < list_min(claimed_days) - 7 OR next_day > list_max(claimed_days) + 7
                THEN 'rebooked'
       END AS difference
FROM compared
WHERE difference IS NOT NULL
