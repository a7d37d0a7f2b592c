-- uses: open_days
WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(hdate)), 1, 1),
                                  make_date(year(max(hdate)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM holidays
)
SELECT calendar_date, open_day = calendar_date AS is_open, open_day,
       (open_day - calendar_date)::INT AS wait_days
FROM days ASOF JOIN open_days ON calendar_date <= open_day
