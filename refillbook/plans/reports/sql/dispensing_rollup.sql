-- uses: dispensed
SELECT (3 - grouping(payer) - grouping(month_start) - grouping(form_class))::INT AS detail,
       payer, month_start, form_class, count(*) AS dispensings,
       count(DISTINCT (file_id, re_line)) AS receipts, count(DISTINCT person_name) AS persons
FROM dispensed
GROUP BY ROLLUP (payer, month_start, form_class)
HAVING count(*) > 0
