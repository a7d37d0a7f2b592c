-- uses: dated_items
WITH item_days AS (
    SELECT person_name, expiry_day,
           unnest(generate_series(due_date, expiry_day, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM dated_items
)
SELECT calendar_date, count(*) AS open_items, count(DISTINCT person_name) AS open_persons,
       count(*) FILTER (expiry_day = calendar_date) AS expiring_items
FROM item_days
GROUP BY calendar_date
