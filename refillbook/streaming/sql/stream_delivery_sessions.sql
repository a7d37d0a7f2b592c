WITH judged AS (
    SELECT *, max(received_at) OVER (PARTITION BY file_id ORDER BY line_no)
              > received_at + INTERVAL 24 HOUR AS is_late
    FROM claim_lines
),
marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY pharmacy_id ORDER BY received_at)
                            + INTERVAL 30 MINUTE AS follows_pause
    FROM judged
    WHERE NOT is_late
),
grouped AS (
    SELECT pharmacy_id, file_id, received_at, 'session' AS row_kind,
           count(*) FILTER (follows_pause)
               OVER (PARTITION BY pharmacy_id ORDER BY received_at) AS no
    FROM marked
    UNION ALL
    SELECT pharmacy_id, file_id, received_at, 'late', 0 FROM judged WHERE is_late
)
SELECT pharmacy_id, row_kind, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM grouped
GROUP BY pharmacy_id, row_kind, no
