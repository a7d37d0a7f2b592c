WITH old_entries AS (
    SELECT person_name, hospital, medicine, $dash_date(l.cz_date) AS cz_date,
           $dash_date(l.next_date) AS next_date,
           round($amount(l.total_amount), 2)::DECIMAL(18, 2) AS total_amount
    FROM legacy_list l
),
new_entries AS (
    SELECT person_name, hospital, medicine, $slash_date(l.cz_date) AS cz_date,
           $slash_date(l.next_date) AS next_date,
           round($amount(l.total_amount), 2)::DECIMAL(18, 2) AS total_amount
    FROM longterm_list l
    QUALIFY list_id = max(list_id) OVER (PARTITION BY pharmacy_id)
),
legacy AS (
    FROM old_entries
    WHERE cz_date IS NULL OR cz_date BETWEEN (SELECT min(cz_date) FROM new_entries)
                                         AND (SELECT max(cz_date) FROM new_entries)
),
sheets AS (
    FROM new_entries
    WHERE cz_date IS NULL OR cz_date BETWEEN (SELECT min(cz_date) FROM old_entries)
                                         AND (SELECT max(cz_date) FROM old_entries)
)
SELECT *, count(*) AS copies
FROM (
    SELECT *, 'both' AS found_in FROM (FROM legacy INTERSECT ALL FROM sheets)
    UNION ALL
    SELECT *, 'legacy_only' FROM (FROM legacy EXCEPT ALL FROM sheets)
    UNION ALL
    SELECT *, 'sheets_only' FROM (FROM sheets EXCEPT ALL FROM legacy)
)
GROUP BY ALL
