-- uses: dated_items
SELECT * EXCLUDE (due_date, expiry_day, cz_day),
       CASE WHEN expiry_day < DATE '2019-10-01' THEN 'archive' ELSE 'store' END AS kept_in,
       CASE WHEN kept_in = 'archive' THEN date_trunc('month', expiry_day)::DATE END AS archive_month
FROM dated_items
