SELECT edition, line_no, f[1] AS change, $code(f[3]) AS drug_code, f[5] AS drug_name,
       f[10] AS unit_name, $amount(f[12]) AS price, $code(f[23]) AS successor, f[32] AS yj_code
FROM (SELECT *, $fields(line_text) AS f FROM master_lines)
WHERE drug_code IS NOT NULL
