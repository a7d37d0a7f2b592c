-- uses: dated_items
SELECT table_key, next_date, 'missing_attribute' AS problem FROM dated_items
WHERE person_name || hospital || medicine || total_amount || expiry || cz_date IS NULL
UNION ALL
SELECT table_key, next_date, 'bad_date' FROM dated_items
WHERE due_date IS NULL OR (expiry IS NOT NULL AND expiry_day IS NULL)
   OR (cz_date IS NOT NULL AND cz_day IS NULL)
UNION ALL
SELECT table_key, next_date, 'key_mismatch' FROM dated_items
WHERE cz_date || person_name || hospital || medicine || total_amount <> table_key
UNION ALL
SELECT table_key, next_date, 'date_order' FROM dated_items
WHERE due_date < cz_day OR due_date > expiry_day
UNION ALL
SELECT table_key, next_date, 'superseded' FROM dated_items
QUALIFY due_date < max(due_date) OVER (PARTITION BY table_key)
