WITH ranked AS (
    SELECT list_id, $slash_date(cz_date) AS day,
           dense_rank() OVER (PARTITION BY list_id ORDER BY day DESC NULLS LAST) AS from_last
    FROM longterm_list
)
SELECT list_id, count(*) AS row_count, count(*) - count(day) AS undated,
       count(DISTINCT day) AS distinct_days, min(day) AS first_day, max(day) AS last_day,
       max(day) FILTER (from_last = 2) AS second_last_day
FROM ranked
GROUP BY list_id
