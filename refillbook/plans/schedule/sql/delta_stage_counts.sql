-- uses: dispensed
WITH fates AS (
    SELECT pharmacy_id, payer, drug_name IS NULL AS is_unnamed,
           CASE WHEN contains(hospital, '架空台クリニック') THEN 'excluded'
                WHEN EXISTS (FROM schedule_store s
                             WHERE s.person_name = d.person_name
                               AND s.cz_date = $slash_text(d.cz_date)) THEN 'known'
                ELSE 'new'
           END AS fate
    FROM dispensed d LEFT JOIN drug_master USING (drug_code)
),
taken_in AS (
    SELECT pharmacy_id, payer, count(*) AS line_count,
           count(*) FILTER (record_type = 'RE') AS receipts
    FROM claim_records
    GROUP BY ALL
)
SELECT pharmacy_id, payer, line_count, receipts, count(fate) AS flat_rows,
       count(*) FILTER (is_unnamed) AS unnamed_drugs,
       count(*) FILTER (fate = 'excluded') AS excluded_rows,
       count(*) FILTER (fate = 'known') AS known_rows,
       count(*) FILTER (fate = 'new') AS new_rows
FROM taken_in LEFT JOIN fates USING (pharmacy_id, payer)
GROUP BY ALL
