-- uses: covered_days
WITH loads AS (
    SELECT person_name, day, count(DISTINCT drug_code) AS drugs FROM covered_days GROUP BY ALL
)
SELECT person_name, max(drugs)::INT AS peak_drugs, first(day ORDER BY drugs DESC, day) AS peak_day,
       count(*) FILTER (drugs >= 6) AS heavy_days
FROM loads
GROUP BY person_name
