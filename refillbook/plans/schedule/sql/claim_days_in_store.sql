-- uses: dispensed
WITH numbered AS (
    SELECT cz_date AS day, row_number() OVER (ORDER BY file_id, cz_line, iy_line) AS place
    FROM dispensed
)
SELECT day AS cz_date, count(*) AS dispensings, min(place) AS first_position,
       (SELECT count(*) FROM schedule_store s WHERE s.cz_date = $slash_text(day)) AS stored_items
FROM numbered
GROUP BY day
