-- uses: loaded_items
SELECT * EXCLUDE (list_id, row_no) FROM loaded_items
