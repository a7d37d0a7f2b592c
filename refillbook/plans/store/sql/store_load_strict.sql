-- uses: list_items
WITH loaded AS (
    FROM list_items i
    WHERE NOT EXISTS (
        FROM typed_list t
        WHERE t.list_id = i.list_id AND bad_fields <> ''
          AND (t.row_no < i.row_no OR regexp_matches(bad_fields, '_date|_amount')))
)
SELECT * EXCLUDE (list_id, row_no)
FROM (FROM loaded UNION ALL BY NAME FROM schedule_store)
QUALIFY row_number() OVER (PARTITION BY table_key, next_date
                           ORDER BY list_id DESC NULLS LAST, row_no DESC) = 1
