SELECT request_id, s.*
FROM store_requests JOIN schedule_store s USING (cz_date, person_name)
WHERE lookup = 'person_day'
