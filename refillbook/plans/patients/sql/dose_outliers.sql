-- uses: valid_drug_lines
WITH usual AS (
    SELECT drug_code, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount
    FROM valid_drug_lines
    WHERE is_daily AND amount > 0
    GROUP BY drug_code
    HAVING count(*) >= 20
)
SELECT file_id, iy_line AS line_no, drug_code, amount, usual_amount,
       CASE WHEN amount <= 0 THEN 'not_positive' ELSE 'too_high' END AS problem
FROM valid_drug_lines LEFT JOIN usual USING (drug_code)
WHERE is_daily AND (amount <= 0 OR amount > 5 * usual_amount)
