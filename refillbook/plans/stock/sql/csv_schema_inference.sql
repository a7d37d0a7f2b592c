WITH cells AS (
    FROM outbound_rows
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (c00, cz_date, c02, c03, standard, c05, total_amount, c07, c08, c09,
                                 c10, medicine, c12, yj_code, c14, c15, c16, c17))
)
SELECT pharmacy_id, file_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}([.][0-9]+)?')) THEN 'decimal'
            WHEN count(coalesce($slash_date(cell), $dash_date(cell))) = count(cell) THEN 'date'
            ELSE 'text'
       END AS inferred_type,
       count(cell) AS filled, count(*) - count(cell) AS missing
FROM cells
GROUP BY pharmacy_id, file_name, column_name
