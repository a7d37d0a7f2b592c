-- uses: master_records
WITH states AS (
    SELECT *, true AS is_listed FROM drug_master
    UNION ALL BY NAME
    SELECT drug_code, drug_name, yj_code, unit_name, round(price, 2)::DECIMAL(18, 2) AS unit_price,
           edition, change <> '9' AS is_listed
    FROM master_records
    WHERE change IN ('3', '5', '9') AND edition NOT IN (
        SELECT edition FROM master_records GROUP BY edition, drug_code HAVING count(*) > 1)
),
changes AS (
    SELECT *, CASE WHEN is_listed THEN (drug_name, yj_code, unit_name, unit_price) END AS state
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY drug_code ORDER BY edition NULLS FIRST)
)
SELECT drug_code, (count(*) FILTER (is_listed) OVER in_time)::INT AS version_no,
       drug_name, yj_code, unit_name, unit_price,
       edition AS valid_from, lead(edition) OVER in_time - 1 AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY drug_code ORDER BY edition NULLS FIRST)
QUALIFY is_listed
