SELECT item_no, item.table_key.s AS table_key_s, item.next_date.s AS next_date_s,
       item.person_name.s AS person_name_s, item.hospital.s AS hospital_s,
       item.medicine.s AS medicine_s, item.total_amount.n AS total_amount_n,
       item.total_amount.s AS total_amount_s, item.expiry.s AS expiry_s,
       item.cz_date.s AS cz_date_s, item.mark.s AS mark_s
FROM scan_items
