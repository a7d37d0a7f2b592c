WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, concat(
        CASE WHEN len(words) < 100 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
applied AS (
    SELECT *, instr(filter_order, letter)::INT AS step, coalesce(list_min(list_transform(
        regexp_extract_all(failed, '.'), lambda f: instr(filter_order, f))), 6) AS removed_at
    FROM judged, orders, letters
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
       count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND good) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM applied
GROUP BY part, filter_order, step, letter
