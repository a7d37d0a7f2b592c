-- Every claim line with its fields (f[1] is c00) and the lines that open its blocks.
WITH parsed AS (SELECT *, $fields(line_text) AS f FROM claim_lines),
opened AS (
    SELECT *,
           f[1] AS record_type,
           max(line_no) FILTER (f[1] = 'RE') OVER so_far AS re_line,
           max(line_no) FILTER (f[1] = 'SH') OVER so_far AS last_sh_line
    FROM parsed
    WINDOW so_far AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT * EXCLUDE (last_sh_line), CASE WHEN last_sh_line > re_line THEN last_sh_line END AS sh_line
FROM opened
