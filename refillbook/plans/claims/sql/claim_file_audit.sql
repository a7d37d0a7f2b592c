-- uses: claim_records
WITH files AS (
    SELECT file_id, count(*) AS line_count, count(*) FILTER (record_type = 'RE') AS receipts,
           first(record_type ORDER BY line_no) IS NOT DISTINCT FROM 'YK' AS has_header,
           last(f[2] ORDER BY line_no) FILTER (record_type = 'GO') AS trailer_count,
           list(line_text ORDER BY line_no) AS texts
    FROM claim_records
    GROUP BY file_id
)
SELECT file_id, line_count, receipts, has_header,
       CASE WHEN regexp_full_match(trailer_count, '[0-9]{1,9}') THEN trailer_count::BIGINT
       END AS declared,
       CASE WHEN declared IS NULL THEN 'no_trailer' WHEN declared = receipts THEN 'ok'
            ELSE 'mismatch'
       END AS file_status,
       nullif(min(file_id) OVER (PARTITION BY texts), file_id) AS copy_of
FROM files
