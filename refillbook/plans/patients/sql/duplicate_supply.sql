-- uses: covered_days
WITH held AS (
    SELECT DISTINCT person_name, left(yj_code, 7) AS ingredient, hospital_code, day
    FROM covered_days JOIN drug_master USING (drug_code)
)
SELECT person_name, ingredient, a.hospital_code AS hospital_code_a,
       b.hospital_code AS hospital_code_b, count(*) AS overlap_days,
       min(day) AS first_day, max(day) AS last_day
FROM held a JOIN held b USING (person_name, ingredient, day)
WHERE a.hospital_code < b.hospital_code
GROUP BY ALL
