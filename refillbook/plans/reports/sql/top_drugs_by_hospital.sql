-- uses: dispensed
WITH counted AS (
    SELECT hospital_code, month_start, drug_code, count(DISTINCT person_name) AS persons,
           count(*) AS dispensings
    FROM dispensed
    WHERE hospital_code IS NOT NULL
    GROUP BY ALL
)
SELECT hospital_code, month_start,
       (row_number() OVER (PARTITION BY hospital_code, month_start
                           ORDER BY persons DESC, dispensings DESC, drug_code))::INT AS drug_rank,
       drug_code, drug_name AS medicine, persons, dispensings
FROM counted LEFT JOIN drug_master USING (drug_code)
QUALIFY drug_rank <= 5
