-- Every list row with its fields read, and the names of those that are bad.
WITH typed AS (
    SELECT *,
           $slash_date(next_date) AS next_day,
           $slash_date(exp_date) AS exp_day,
           round($amount(total_amount), 2)::DECIMAL(18, 2) AS amount,
           CASE WHEN cz_date IS NULL THEN min($slash_date(cz_date)) OVER (PARTITION BY list_id)
                ELSE $slash_date(cz_date)
           END AS cz_day
    FROM longterm_list
)
SELECT *,
       concat_ws(',',
                 CASE WHEN person_name IS NULL THEN 'person_name' END,
                 CASE WHEN hospital IS NULL THEN 'hospital' END,
                 CASE WHEN medicine IS NULL THEN 'medicine' END,
                 CASE WHEN next_day IS NULL THEN 'next_date' END,
                 CASE WHEN amount IS NULL THEN 'total_amount' END,
                 CASE WHEN exp_day IS NULL THEN 'exp_date' END,
                 CASE WHEN cz_day IS NULL THEN 'cz_date' END) AS bad_fields
FROM typed
