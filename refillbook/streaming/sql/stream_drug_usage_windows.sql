-- uses: dispensed
WITH windowed AS (
    SELECT drug_code, quantity,
           date_trunc('week', cz_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM dispensed
)
SELECT drug_code, window_start, count(*) AS dispensings,
       sum(quantity)::DECIMAL(28, 5) AS total_amount
FROM windowed
GROUP BY ALL
