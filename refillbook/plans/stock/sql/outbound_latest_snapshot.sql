SELECT pharmacy_id, file_name, row_no, $slash_date(o.cz_date) AS cz_date, standard,
       $amount(o.total_amount) AS total_amount, medicine, yj_code
FROM outbound_rows o
WHERE starts_with(file_name, '出庫')
QUALIFY file_name = max(file_name) OVER (PARTITION BY pharmacy_id)
