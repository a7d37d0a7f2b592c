-- uses: valid_events
WITH daily AS (
    SELECT hospital_code, cz_date, hospital
    FROM valid_events
    WHERE hospital_code IS NOT NULL AND hospital IS NOT NULL
    GROUP BY hospital_code, cz_date, hospital
    QUALIFY row_number() OVER (PARTITION BY hospital_code, cz_date
                               ORDER BY count(*) DESC, hospital) = 1
),
changes AS (
    FROM daily
    QUALIFY hospital IS DISTINCT FROM
            lag(hospital) OVER (PARTITION BY hospital_code ORDER BY cz_date)
)
SELECT hospital_code, (row_number() OVER runs)::INT AS name_no, hospital, cz_date AS valid_from,
       lead(cz_date) OVER runs - 1 AS valid_to
FROM changes
WINDOW runs AS (PARTITION BY hospital_code ORDER BY cz_date)
