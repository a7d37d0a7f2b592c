SELECT *, $slash_date(next_date) AS due_date, $slash_date(expiry) AS expiry_day,
       $slash_date(cz_date) AS cz_day
FROM schedule_store
