-- uses: loaded_items
WITH earlier AS (
    SELECT cz_date, person_name, count(*) AS item_count FROM schedule_store GROUP BY ALL
),
entries AS (
    SELECT cz_date, person_name, count(*) AS item_count
    FROM loaded_items
    WHERE cz_date IS NOT NULL AND person_name IS NOT NULL
    GROUP BY ALL
)
SELECT cz_date, person_name, date_trunc('month', $slash_date(cz_date))::DATE AS month_start,
       entries.item_count, coalesce(earlier.item_count, 0) AS items_before
FROM entries LEFT JOIN earlier USING (cz_date, person_name)
