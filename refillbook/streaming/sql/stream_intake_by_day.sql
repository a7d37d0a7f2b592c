-- uses: claim_records
SELECT payer, received_at::DATE AS received_day, count(*) AS line_count,
       count(*) FILTER (record_type = 'RE') AS receipts,
       count(*) FILTER (record_type = 'CZ') AS event_lines,
       count(*) FILTER (record_type = 'CZ' AND ($era_date(f[4]) IS NULL OR $days(f[6]) IS NULL))
           AS bad_event_lines
FROM claim_records
GROUP BY ALL
