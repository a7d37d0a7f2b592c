-- uses: covered_days
SELECT person_name, left(yj_code, 7) AS ingredient, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS covered_days,
       count(DISTINCT day) / (max(day) - min(day) + 1) AS coverage
FROM covered_days JOIN drug_master USING (drug_code)
WHERE yj_code IS NOT NULL
GROUP BY ALL
