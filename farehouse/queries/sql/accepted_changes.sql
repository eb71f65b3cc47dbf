SELECT *,
    row_number() OVER (PARTITION BY card ORDER BY seq, _source_line_number, _file_hash) AS step
FROM stage_registry_log
WHERE reject_rules = ''
