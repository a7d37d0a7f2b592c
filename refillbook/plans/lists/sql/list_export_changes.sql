WITH pairs AS (
    SELECT pharmacy_id, list_id AS newer_id,
           lag(list_id) OVER (PARTITION BY pharmacy_id ORDER BY list_id) AS older_id
    FROM (SELECT DISTINCT pharmacy_id, list_id FROM longterm_list)
    QUALIFY older_id IS NOT NULL
),
entries AS (
    SELECT *, to_json([person_name, hospital, medicine, cz_date])::VARCHAR AS entry
    FROM longterm_list
    QUALIFY row_no = max(row_no) OVER (PARTITION BY pharmacy_id, list_id, entry)
),
newer AS (FROM entries JOIN pairs USING (pharmacy_id) WHERE list_id = newer_id),
older AS (FROM entries JOIN pairs USING (pharmacy_id) WHERE list_id = older_id)
SELECT pharmacy_id, newer_id AS list_id,
       CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed' ELSE 'edited'
       END AS change_kind,
       coalesce(n.row_no, o.row_no) AS row_no,
       coalesce(n.person_name, o.person_name) AS person_name,
       coalesce(n.medicine, o.medicine) AS medicine,
       o.next_date AS old_next_date, n.next_date AS new_next_date
FROM newer n FULL JOIN older o USING (pharmacy_id, newer_id, entry)
WHERE o.row_no IS NULL OR n.row_no IS NULL
   OR o.next_date IS DISTINCT FROM n.next_date
   OR o.total_amount IS DISTINCT FROM n.total_amount
   OR o.exp_date IS DISTINCT FROM n.exp_date
