-- uses: dated_items, open_days
WITH rolled AS (
    SELECT i.*, nullif(open_day, due_date) AS new_day, new_day + 14 AS new_expiry
    FROM dated_items i ASOF LEFT JOIN open_days ON due_date <= open_day
),
rebooked AS (
    SELECT table_key, coalesce($slash_text(new_day), r.next_date) AS next_date,
           person_name, hospital, medicine, total_amount,
           coalesce($slash_text(new_expiry), r.expiry) AS expiry, cz_date,
           CASE WHEN new_day IS NOT NULL THEN r.next_date END AS moved_from
    FROM rolled r
)
FROM rebooked
QUALIFY row_number() OVER (PARTITION BY table_key, next_date
                           ORDER BY moved_from DESC NULLS FIRST) = 1
