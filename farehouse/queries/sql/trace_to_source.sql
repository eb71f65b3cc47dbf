SELECT event_date, operator_code, _file_hash, min(_source_file) AS source_file,
    min(_ingested_at) AS loaded_at,
    (SELECT run_id FROM ingest_log AS l
        WHERE status = 'OK' AND l.source_name = o.source_name AND file_hash = _file_hash
        ORDER BY started_at, run_id LIMIT 1) AS run_id,
    min(_source_line_number) AS first_line, max(_source_line_number) AS last_line,
    count(*) AS boardings, sum(amount)::DECIMAL(20, 2) AS amount
FROM unified_events JOIN raw_origins AS o USING (operator_code, _file_hash, _source_line_number)
GROUP BY event_date, operator_code, _file_hash, o.source_name
