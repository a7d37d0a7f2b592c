-- uses: dispensed
WITH RECURSIVE fills AS (
    SELECT person_name, drug_code, cz_date, max(days) AS supply_days,
           row_number() OVER (PARTITION BY person_name, drug_code ORDER BY cz_date) AS fill_no
    FROM dispensed
    WHERE is_daily AND person_name IS NOT NULL
    GROUP BY person_name, drug_code, cz_date
),
started AS (
    SELECT *, cz_date AS start_date FROM fills WHERE fill_no = 1
    UNION ALL
    SELECT f.*, greatest(f.cz_date, s.start_date + s.supply_days)
    FROM started s
    JOIN fills f
      ON f.person_name = s.person_name AND f.drug_code = s.drug_code AND f.fill_no = s.fill_no + 1
)
SELECT person_name, drug_code, cz_date, supply_days, (start_date - cz_date)::INT AS leftover_days,
       start_date + supply_days AS run_out_date
FROM started
