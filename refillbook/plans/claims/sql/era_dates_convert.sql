-- uses: claim_records
WITH texts AS (
    SELECT 'birth' AS date_field, f[7] AS era_text FROM claim_records WHERE record_type = 'RE'
    UNION ALL SELECT 'prescribed', f[3] FROM claim_records WHERE record_type = 'CZ'
    UNION ALL SELECT 'dispensed', f[4] FROM claim_records WHERE record_type = 'CZ'
),
dated AS (
    SELECT date_field, era_text, count(*) AS line_count, $era_date(era_text) AS calendar_date
    FROM texts
    WHERE era_text IS NOT NULL
    GROUP BY date_field, era_text
)
SELECT *,
       CASE WHEN calendar_date >= DATE '2019-05-01' THEN 500 + year(calendar_date) - 2018
            WHEN calendar_date >= DATE '1989-01-08' THEN 400 + year(calendar_date) - 1988
            WHEN calendar_date >= DATE '1926-12-25' THEN 300 + year(calendar_date) - 1925
            WHEN calendar_date >= DATE '1912-07-30' THEN 200 + year(calendar_date) - 1911
       END || strftime(calendar_date, '%m%d') AS canonical_text
FROM dated
