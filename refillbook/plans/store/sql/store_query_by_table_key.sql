SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY s.next_date))::INT AS item_rank, s.*
FROM store_requests r JOIN schedule_store s ON s.table_key = r.table_key
WHERE lookup = 'key_only'
