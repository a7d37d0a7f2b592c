-- uses: visits, open_days
SELECT person_name, hospital_code, cz_date, supply_days, open_day AS due_date,
       open_day + 14 AS exp_date, return_date,
       CASE WHEN return_date <= due_date THEN 'on_time'
            WHEN return_date <= exp_date THEN 'late'
            WHEN return_date IS NULL AND exp_date > max(cz_date) OVER () THEN 'open'
            ELSE 'missed'
       END AS outcome
FROM visits ASOF JOIN open_days ON cz_date + supply_days <= open_day
