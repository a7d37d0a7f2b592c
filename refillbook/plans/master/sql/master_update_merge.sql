-- uses: deciding_updates
SELECT drug_code, drug_name, yj_code, unit_name, round(price, 2)::DECIMAL(18, 2) AS unit_price,
       edition
FROM deciding_updates
WHERE change <> '9'
UNION ALL BY NAME
FROM drug_master ANTI JOIN deciding_updates USING (drug_code)
