-- uses: dated_items
WITH booked AS (
    FROM dated_items
    WHERE person_name IS NOT NULL
    QUALIFY due_date = max(due_date) OVER (PARTITION BY table_key)
)
SELECT due_date, person_name,
       row_number() OVER (PARTITION BY due_date ORDER BY person_name) AS day_rank,
       count(*) AS item_count,
       coalesce(string_agg(DISTINCT medicine, '|' ORDER BY medicine), '') AS medicines,
       min(expiry_day) AS first_expiry
FROM booked
GROUP BY due_date, person_name
