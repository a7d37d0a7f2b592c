-- uses: deciding_updates, coded_lines
WITH RECURSIVE links AS (FROM deciding_updates WHERE change = '9' AND successor IS NOT NULL),
walks AS (
    SELECT drug_code, successor AS reached, [drug_code] AS passed FROM links
    UNION ALL
    SELECT w.drug_code, successor, list_append(passed, reached)
    FROM walks w JOIN links l ON l.drug_code = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (FROM walks WHERE reached NOT IN (SELECT drug_code FROM links))
SELECT l.drug_code, reached AS final_code, len(passed)::INT AS hops,
       (SELECT count(*) FROM coded_lines c WHERE c.drug_code = l.drug_code) AS line_count
FROM links l LEFT JOIN ends USING (drug_code)
