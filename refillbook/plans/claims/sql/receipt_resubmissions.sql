-- uses: submissions
WITH contents AS (
    SELECT file_id, re_line,
           list(line_text ORDER BY line_no) FILTER (record_type IN ('SH', 'CZ', 'IY')) AS texts
    FROM claim_records
    GROUP BY ALL
)
SELECT s.file_id, s.re_line AS line_no, submission::INT AS submission,
       previous_file_id, previous_line_no, own.texts IS DISTINCT FROM previous.texts AS is_changed
FROM submissions s
JOIN contents own ON own.file_id = s.file_id AND own.re_line = s.re_line
JOIN contents previous
  ON previous.file_id = previous_file_id AND previous.re_line = previous_line_no
