-- uses: dispensed, outbound_latest_snapshot
WITH stock AS (
    SELECT pharmacy_id, cz_date, medicine, sum(total_amount) AS total
    FROM outbound_latest_snapshot
    WHERE cz_date IS NOT NULL AND medicine IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
),
periods AS (
    SELECT pharmacy_id, min(cz_date) AS first_day, max(cz_date) AS last_day FROM stock GROUP BY ALL
),
claims AS (
    SELECT pharmacy_id, cz_date, drug_name AS medicine, sum(quantity) AS total
    FROM dispensed JOIN drug_master USING (drug_code) JOIN periods USING (pharmacy_id)
    WHERE drug_name IS NOT NULL AND cz_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT pharmacy_id, cz_date, medicine,
       coalesce(claims.total, 0)::DECIMAL(28, 5) AS claimed,
       coalesce(stock.total, 0)::DECIMAL(28, 5) AS issued,
       (issued - claimed)::DECIMAL(28, 5) AS difference
FROM claims FULL JOIN stock USING (pharmacy_id, cz_date, medicine)
WHERE difference <> 0
