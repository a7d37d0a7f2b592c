-- uses: visits, open_days
WITH RECURSIVE today AS (SELECT max(cz_date) AS day FROM visits),
moves AS MATERIALIZED (
    SELECT due_date, open_day
    FROM (SELECT day + unnest(range(-14, 181))::INT AS due_date FROM today)
    ASOF JOIN open_days ON due_date <= open_day
    WHERE open_day <= (FROM today) + 180
),
steps AS (
    SELECT person_name, hospital_code, 0 AS visit_no, cz_date AS visit_date, supply_days
    FROM visits
    WHERE return_date IS NULL AND supply_days >= 1 AND cz_date + supply_days + 14 >= (FROM today)
    UNION ALL
    SELECT person_name, hospital_code, visit_no + 1, open_day, supply_days
    FROM steps JOIN moves ON due_date = visit_date + supply_days
)
FROM steps WHERE visit_no > 0
