WITH deliveries AS (
    SELECT pharmacy_id, file_id, min(received_at) AS delivered_at,
           delivered_at + INTERVAL 168 HOUR AS deadline
    FROM claim_lines
    GROUP BY pharmacy_id, file_id, received_at::DATE
),
exports AS (SELECT DISTINCT pharmacy_id, list_id, exported_at FROM longterm_list),
moments AS (SELECT received_at AS moment FROM claim_lines UNION SELECT exported_at FROM exports)
SELECT d.pharmacy_id, file_id, delivered_at, count(exported_at) AS export_count,
       min(exported_at) AS first_exported_at,
       CASE WHEN export_count > 0 THEN 'exported'
            WHEN deadline < (SELECT max(moment) FROM moments) THEN 'missed'
            ELSE 'pending'
       END AS delivery_status
FROM deliveries d
LEFT JOIN exports e
    ON e.pharmacy_id = d.pharmacy_id AND exported_at BETWEEN delivered_at AND deadline
GROUP BY d.pharmacy_id, file_id, delivered_at, deadline
