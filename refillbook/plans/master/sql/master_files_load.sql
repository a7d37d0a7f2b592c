-- uses: master_records
SELECT edition, drug_code, last(drug_name ORDER BY line_no) AS drug_name,
       last(yj_code ORDER BY line_no) AS yj_code, count(*) AS listings,
       max(count(*)) OVER (PARTITION BY edition) = 1 AS edition_ok
FROM master_records
GROUP BY edition, drug_code
