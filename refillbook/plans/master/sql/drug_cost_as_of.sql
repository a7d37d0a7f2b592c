-- uses: dispensed, master_records
WITH prices AS (
    SELECT drug_code, edition, last(price ORDER BY line_no) AS price
    FROM master_records
    WHERE change IN ('3', '5') AND price IS NOT NULL
    GROUP BY drug_code, edition
),
priced AS (
    SELECT d.*, coalesce(price, unit_price) AS paid
    FROM dispensed d
    ASOF LEFT JOIN prices p ON p.drug_code = d.drug_code AND cz_date >= edition
    LEFT JOIN drug_master m ON m.drug_code = d.drug_code
)
SELECT pharmacy_id, month_start, count(*) AS dispensings, count(*) - count(paid) AS unpriced,
       round(coalesce(sum(quantity::DECIMAL(38, 5) * paid), 0), 2)::DECIMAL(28, 2) AS drug_cost
FROM priced
GROUP BY pharmacy_id, month_start
