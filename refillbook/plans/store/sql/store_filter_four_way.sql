SELECT request_id, s.*
FROM store_requests JOIN schedule_store s USING (cz_date, person_name, hospital, medicine)
WHERE lookup = 'four_way'
