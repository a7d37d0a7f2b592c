-- uses: claim_records
WITH marked AS (
    SELECT *, max(line_no) FILTER (record_type = 'GO') OVER (PARTITION BY file_id) AS trailer_line
    FROM claim_records
)
SELECT file_id, count(*) AS line_count, min(received_at) AS first_received, trailer_line,
       CASE WHEN trailer_line < 1 THEN 0
            ELSE trailer_line - count(*) FILTER (line_no BETWEEN 1 AND trailer_line)
       END AS missing_lines,
       CASE WHEN missing_lines = 0 THEN max(received_at) FILTER (line_no BETWEEN 1 AND trailer_line)
       END AS completed_at
FROM marked
GROUP BY file_id, trailer_line
