-- uses: schedule_rows
WITH list_days AS (
    SELECT DISTINCT $dash_date(cz_date) AS day FROM legacy_list WHERE day IS NOT NULL
)
SELECT 'list' AS origin, row_no, person_name, mark, hospital, medicine, next_date, total_amount,
       mark2, exp_date, standard,
       coalesce(cz_date, (SELECT min(day)::VARCHAR FROM list_days)) AS cz_date
FROM legacy_list
UNION ALL
SELECT 'claims', NULL, person_name, '', hospital, medicine, next_date::VARCHAR,
       regexp_replace(rtrim(total_amount::VARCHAR, '0'), '[.]$', '.0'),
       '', exp_date::VARCHAR, '', cz_date::VARCHAR
FROM schedule_rows
WHERE cz_date > (SELECT day FROM list_days ORDER BY day DESC LIMIT 1 OFFSET 1)
  AND NOT contains(coalesce(hospital, ''), '霧楡会')
