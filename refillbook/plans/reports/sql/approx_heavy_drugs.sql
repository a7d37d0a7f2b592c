-- uses: coded_lines
SELECT pharmacy_id, drug_code, count(*) AS estimated_lines,
       (sum(count(*)) OVER (PARTITION BY pharmacy_id))::BIGINT AS total_lines
FROM coded_lines
GROUP BY pharmacy_id, drug_code
QUALIFY estimated_lines * 100 >= total_lines
