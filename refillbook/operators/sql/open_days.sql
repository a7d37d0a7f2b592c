-- Every open day that a readable date can lead to.
SELECT day::DATE AS open_day
FROM range(DATE '1900-01-01', DATE '2210-01-01', INTERVAL 1 DAY) AS calendar(day)
WHERE dayname(day) <> 'Sunday' AND NOT EXISTS (FROM holidays WHERE hdate = day::DATE)
