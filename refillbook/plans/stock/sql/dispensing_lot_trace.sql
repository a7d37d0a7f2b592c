-- uses: dispensed, outbound_latest_snapshot
WITH movements AS (
    SELECT s.*, o.c09 AS lot
    FROM outbound_latest_snapshot s JOIN outbound_rows o USING (pharmacy_id, file_name, row_no)
    WHERE s.cz_date IS NOT NULL AND s.medicine IS NOT NULL AND s.total_amount IS NOT NULL
),
periods AS (
    SELECT pharmacy_id, min(cz_date) AS first_day, max(cz_date) AS last_day
    FROM movements
    GROUP BY ALL
),
demands AS (
    SELECT d.*, drug_name AS medicine,
           sum(quantity) OVER (PARTITION BY pharmacy_id, drug_name
                               ORDER BY cz_date, file_id, cz_line, iy_line) AS up_to
    FROM dispensed d JOIN drug_master USING (drug_code) JOIN periods USING (pharmacy_id)
    WHERE drug_name IS NOT NULL AND cz_date BETWEEN first_day AND last_day AND quantity > 0
),
supplies AS (
    SELECT *, sum(total_amount) OVER (PARTITION BY pharmacy_id, medicine
                                      ORDER BY cz_date, row_no) AS up_to
    FROM movements
    WHERE total_amount > 0
),
covered AS (
    SELECT file_id, cz_line, iy_line, s.up_to AS place, row_no, lot,
           least(d.up_to, s.up_to) - greatest(d.up_to - quantity, s.up_to - total_amount) AS taken
    FROM demands d JOIN supplies s USING (pharmacy_id, medicine)
    WHERE taken > 0
),
parts AS (
    FROM covered
    UNION ALL BY NAME
    SELECT file_id, cz_line, iy_line, quantity - coalesce(sum(covered.taken), 0) AS taken
    FROM demands LEFT JOIN covered USING (file_id, cz_line, iy_line)
    GROUP BY file_id, cz_line, iy_line, quantity
)
SELECT file_id, cz_line, iy_line,
       row_number() OVER (PARTITION BY file_id, cz_line, iy_line ORDER BY place)::INT AS part_no,
       pharmacy_id, person_name, medicine, cz_date, row_no, lot, taken::DECIMAL(18, 5) AS allocated
FROM parts JOIN demands USING (file_id, cz_line, iy_line)
WHERE taken > 0
