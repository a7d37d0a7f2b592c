-- uses: valid_events
WITH active AS (
    SELECT person_name, date_trunc('month', cz_date)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY person_name) AS cohort_month
    FROM valid_events
    WHERE person_name IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT person_name) AS cohort_size FROM active GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT person_name) AS active_persons, cohort_size,
       count(DISTINCT person_name) / cohort_size AS retained
FROM active JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
