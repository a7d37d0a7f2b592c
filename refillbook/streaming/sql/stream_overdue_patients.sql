WITH today AS (SELECT max(exported_at)::DATE FROM longterm_list),
bookings AS (
    SELECT person_name, hospital, $slash_date(l.cz_date) AS cz_day,
           $slash_date(l.next_date) AS next_day, $slash_date(l.exp_date) AS exp_day
    FROM longterm_list l
    WHERE person_name || hospital || cz_day || next_day || exp_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_name, hospital
                               ORDER BY cz_day DESC, list_id DESC, row_no DESC) = 1
)
SELECT person_name, hospital, cz_day AS cz_date, next_day AS next_date, exp_day AS exp_date,
       ((FROM today) - next_day)::INT AS days_overdue, exp_day < (FROM today) AS is_expired
FROM bookings
WHERE next_day < (FROM today)
