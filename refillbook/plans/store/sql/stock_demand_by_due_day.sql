-- uses: dated_items
WITH booked AS (
    FROM dated_items
    WHERE medicine IS NOT NULL AND total_amount IS NOT NULL
    QUALIFY due_date = max(due_date) OVER (PARTITION BY table_key)
),
daily AS (
    SELECT medicine, due_date, count(DISTINCT person_name) AS persons,
           sum(total_amount)::DECIMAL(28, 2) AS day_amount
    FROM booked
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(day_amount) FROM daily w
        WHERE w.medicine = d.medicine AND w.due_date BETWEEN d.due_date AND d.due_date + 6
       )::DECIMAL(28, 2) AS week_amount
FROM daily d
