-- uses: valid_events
SELECT person_name, hospital_code, cz_date, max(days) AS supply_days,
       lead(cz_date) OVER (PARTITION BY person_name, hospital_code ORDER BY cz_date) AS return_date
FROM valid_events
WHERE is_daily AND person_name IS NOT NULL AND hospital_code IS NOT NULL
GROUP BY person_name, hospital_code, cz_date
