-- uses: receipts, valid_events
WITH on_any_day AS (
    SELECT person_name, hospital, list(DISTINCT pharmacy_id) AS ids FROM receipts GROUP BY ALL
),
on_the_day AS (
    SELECT person_name, hospital, cz_date AS cz_day, list(DISTINCT pharmacy_id) AS ids
    FROM valid_events
    GROUP BY ALL
),
assigned AS (
    SELECT l.*, coalesce(on_the_day.ids, on_any_day.ids, []) AS ids
    FROM (SELECT *, $dash_date(cz_date) AS cz_day, $dash_date(next_date) AS next_day,
                 $dash_date(exp_date) AS exp_day
          FROM legacy_list) l
    LEFT JOIN on_any_day USING (person_name, hospital)
    LEFT JOIN on_the_day USING (person_name, hospital, cz_day)
)
SELECT row_no,
       CASE len(ids) WHEN 0 THEN 'unknown' WHEN 1 THEN 'moved' ELSE 'ambiguous' END AS outcome,
       CASE WHEN len(ids) = 1 THEN ids[1] END AS pharmacy_id,
       CASE WHEN len(ids) = 1 THEN row_number() OVER (PARTITION BY ids ORDER BY row_no)
       END AS sheet_row,
       person_name, mark, hospital, medicine,
       coalesce($slash_text(next_day), next_date) AS next_date, total_amount, mark2,
       coalesce($slash_text(exp_day), exp_date) AS exp_date, standard,
       coalesce($slash_text(cz_day), cz_date) AS cz_date
FROM assigned
