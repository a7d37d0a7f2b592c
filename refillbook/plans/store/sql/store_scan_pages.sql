WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY table_key, next_date) AS place FROM schedule_store
)
SELECT (place - 1) // 10000 + 1 AS page_no, ((place - 1) % 10000 + 1)::INT AS page_position,
       place % 10000 = 0 AND place < count(*) OVER () AS is_resume_key, * EXCLUDE (place)
FROM numbered
