-- uses: claim_records
SELECT f[82] AS field_value, row_number() OVER (ORDER BY f[82]) AS value_rank,
       count(*) AS line_count
FROM claim_records
WHERE f[82] IS NOT NULL
GROUP BY f[82]
