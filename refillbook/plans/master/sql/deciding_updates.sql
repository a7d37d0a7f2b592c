-- uses: master_records
FROM master_records
WHERE change IN ('3', '5', '9')
QUALIFY row_number() OVER (PARTITION BY drug_code ORDER BY edition DESC, line_no DESC) = 1
