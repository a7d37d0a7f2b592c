-- uses: coded_lines
SELECT c.drug_code, m.drug_code IS NOT NULL AS in_master, count(*) AS line_count,
       count(DISTINCT file_id) AS file_count, count(DISTINCT pharmacy_id) AS pharmacy_count
FROM coded_lines c LEFT JOIN drug_master m ON m.drug_code = c.drug_code
WHERE drug_name IS NULL
GROUP BY ALL
