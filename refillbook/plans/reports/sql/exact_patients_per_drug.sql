-- uses: dispensed
WITH firsts AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY drug_code, person_name) AS is_new
    FROM dispensed
    WHERE person_name IS NOT NULL
)
SELECT drug_code, month_start, count(*) AS dispensings,
       count(DISTINCT person_name) AS month_persons,
       (sum(count(DISTINCT person_name) FILTER (is_new))
            OVER (PARTITION BY drug_code ORDER BY month_start))::BIGINT AS persons_to_date
FROM firsts
GROUP BY drug_code, month_start
