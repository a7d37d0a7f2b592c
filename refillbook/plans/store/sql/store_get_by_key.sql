SELECT request_id, s.table_key IS NOT NULL AS is_found, s.* EXCLUDE (table_key, next_date)
FROM store_requests r
LEFT JOIN schedule_store s ON s.table_key = r.table_key AND s.next_date = r.next_date
WHERE lookup = 'full_key'
