-- uses: typed_list
SELECT list_id, row_no, pharmacy_id, person_name, bad_fields FROM typed_list WHERE bad_fields <> ''
