SELECT source_name, column_name, value AS raw_value, count(*) AS value_count
FROM raw_cells
WHERE source_name <> 'registry_log'
GROUP BY source_name, column_name, value
QUALIFY count(*) OVER (PARTITION BY source_name, column_name) <= 20
