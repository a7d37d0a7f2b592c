-- uses: dispensed
SELECT person_name, drug_code, hospital_code, cz_date, cz_date + unnest(range(days))::INT AS day
FROM dispensed
WHERE is_daily AND person_name IS NOT NULL
