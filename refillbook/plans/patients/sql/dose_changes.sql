-- uses: dispensed
SELECT person_name, drug_code, cz_date, max(amount) AS dose,
       lag(cz_date) OVER therapy AS previous_date, lag(max(amount)) OVER therapy AS previous_dose
FROM dispensed
WHERE is_daily AND person_name IS NOT NULL
GROUP BY person_name, drug_code, cz_date
WINDOW therapy AS (PARTITION BY person_name, drug_code ORDER BY cz_date)
QUALIFY dose <> previous_dose
