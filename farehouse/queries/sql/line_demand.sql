SELECT event_date, operator_code, line_name, count(*) AS boardings,
    count(*) FILTER (NOT is_transfer) AS trips, sum(amount)::DECIMAL(20, 2) AS amount
FROM unified_events JOIN raw_origins USING (operator_code, _file_hash, _source_line_number)
GROUP BY ALL
