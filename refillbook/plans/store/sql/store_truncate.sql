SELECT table_key, next_date, 0::BIGINT AS items_left FROM schedule_store
