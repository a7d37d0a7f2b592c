SELECT count(*) AS item_count, count(DISTINCT table_key) AS table_keys,
       count(DISTINCT person_name) AS persons, min(day) AS first_day, max(day) AS last_day,
       count(*) - count(day) AS undated
FROM (SELECT *, $slash_date(cz_date) AS day FROM schedule_store)
