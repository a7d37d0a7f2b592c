-- uses: dated_items
WITH spelled AS (SELECT *, $slash_date(cz_date) AS day FROM dated_items),
keyed AS (
    SELECT *, coalesce($slash_text(day) || person_name || hospital || medicine || total_amount,
                       table_key) AS right_key
    FROM spelled
)
SELECT right_key AS table_key, next_date, person_name, hospital, medicine, total_amount, expiry,
       cz_date
FROM keyed k
QUALIFY day IS NULL
    OR (due_date IS NULL OR due_date = max(due_date) OVER (PARTITION BY right_key))
    AND row_number() OVER (PARTITION BY right_key, next_date
                           ORDER BY k.table_key = right_key DESC, k.table_key DESC) = 1
