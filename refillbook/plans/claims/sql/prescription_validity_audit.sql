-- uses: valid_events
SELECT e.file_id, line_no, e.pharmacy_id, person_name, $era_date(f[3]) AS prescribed, cz_date,
       (cz_date - prescribed)::INT AS age_days,
       CASE WHEN prescribed IS NULL THEN 'undated'
            WHEN prescribed > cz_date THEN 'postdated'
            WHEN cz_date > prescribed + 3 THEN 'expired'
       END AS problem
FROM valid_events e JOIN claim_records c ON c.file_id = e.file_id AND line_no = cz_line
WHERE problem IS NOT NULL
