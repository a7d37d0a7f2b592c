WITH lines AS (FROM claim_lines WHERE payer IN ('tokyo', 'national')),
months AS (
    SELECT pharmacy_id, date_trunc('month', received_at)::DATE AS month_start,
           min(received_at) AS opened_at,
           min(received_at) FILTER (payer = 'tokyo') AS first_tokyo,
           min(received_at) FILTER (payer = 'national') AS first_national
    FROM lines
    GROUP BY ALL
)
SELECT pharmacy_id, month_start,
       CASE WHEN first_tokyo = opened_at THEN 'national' ELSE 'tokyo' END AS missing_payer,
       opened_at, opened_at + INTERVAL 120 HOUR AS due_at,
       CASE WHEN first_tokyo = opened_at THEN first_national ELSE first_tokyo END AS resolved_at
FROM months
WHERE (resolved_at IS NULL OR resolved_at > due_at)
  AND due_at < (SELECT max(received_at) FROM lines)
