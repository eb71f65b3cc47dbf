SELECT *
FROM station_catalog
WHERE operator_code IN ('TM', 'TU', 'AM', 'MR')
QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY operator_code)
