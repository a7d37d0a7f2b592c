-- uses: covered_days
WITH marked AS (
    SELECT person_name, drug_code, day, bool_or(day = cz_date) AS is_fill,
           coalesce(day - lag(day) OVER (PARTITION BY person_name, drug_code ORDER BY day) > 15,
                    true) AS opens
    FROM covered_days
    GROUP BY person_name, drug_code, day
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY person_name, drug_code ORDER BY day) AS n
    FROM marked
)
SELECT person_name, drug_code, n::INT AS episode_no, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (is_fill) AS fills
FROM numbered
GROUP BY ALL
