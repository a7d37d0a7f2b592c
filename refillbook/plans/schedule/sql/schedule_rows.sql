-- uses: dispensed, open_days
WITH own AS (
    SELECT e.*, open_day AS own_date
    FROM valid_events e ASOF JOIN open_days ON cz_date + days <= open_day
),
booked AS (
    SELECT file_id, cz_line, own_date + 14 AS exp_date,
           CASE WHEN is_daily THEN own_date
                ELSE coalesce(arg_min(own_date, cz_line) FILTER (is_daily) OVER so_far, own_date)
           END AS next_date
    FROM own
    WINDOW so_far AS (PARTITION BY file_id, re_line, cz_date ORDER BY cz_line)
)
SELECT d.*, drug_name AS medicine, next_date, exp_date, quantity AS total_amount,
       round(quantity, 2)::DECIMAL(18, 2)::VARCHAR AS amount_text,
       $slash_text(cz_date) AS cz_text,
       $slash_text(next_date) AS next_text,
       $slash_text(exp_date) AS exp_text,
       cz_text || person_name || hospital || drug_name || amount_text AS key_text
FROM dispensed d
JOIN booked USING (file_id, cz_line)
LEFT JOIN drug_master USING (drug_code)
