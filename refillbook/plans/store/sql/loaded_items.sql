-- uses: list_items
FROM (FROM list_items UNION ALL BY NAME FROM schedule_store)
QUALIFY row_number() OVER (PARTITION BY table_key, next_date
                           ORDER BY list_id DESC NULLS LAST, row_no DESC) = 1
