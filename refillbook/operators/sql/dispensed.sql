-- uses: valid_events, valid_drug_lines
SELECT e.*, iy_line, drug_code, amount,
       (CASE WHEN e.is_daily THEN amount * days ELSE amount END)::DECIMAL(18, 5) AS quantity,
       date_trunc('month', cz_date)::DATE AS month_start
FROM valid_events e JOIN valid_drug_lines USING (file_id, sh_line)
