WITH days AS (
    SELECT cz_date, count(*) AS request_count FROM store_requests WHERE lookup = 'day' GROUP BY ALL
)
SELECT s.*, request_count FROM schedule_store s JOIN days USING (cz_date)
