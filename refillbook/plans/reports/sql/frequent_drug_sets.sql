-- uses: dispensed
WITH baskets AS (
    SELECT DISTINCT person_name, drug_code FROM dispensed WHERE person_name IS NOT NULL
),
everyone AS (SELECT count(DISTINCT person_name) FROM baskets),
needed AS (SELECT greatest(2, ((FROM everyone) + 999) // 1000)),
twos AS (
    SELECT person_name, [a.drug_code, b.drug_code] AS codes
    FROM baskets a JOIN baskets b USING (person_name)
    WHERE a.drug_code < b.drug_code
    QUALIFY count(*) OVER (PARTITION BY codes) >= (FROM needed)
),
threes AS (
    SELECT person_name, list_append(s.codes, drug_code) AS codes
    FROM twos s JOIN baskets USING (person_name)
    WHERE drug_code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, drug_code) >= (FROM needed)
),
fours AS (
    SELECT person_name, list_append(s.codes, drug_code) AS codes
    FROM threes s JOIN baskets USING (person_name)
    WHERE drug_code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, drug_code) >= (FROM needed)
)
SELECT array_to_string(codes, ',') AS drug_codes, len(codes)::INT AS set_size, count(*) AS persons,
       count(*) / (FROM everyone) AS person_share
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codes
