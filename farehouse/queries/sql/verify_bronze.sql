WITH records AS (
    SELECT 'brt_validations' AS source_name, COLUMNS('^_'), [validacion_id] AS id,
        to_json(row(*COLUMNS('^[^_]'))) AS content
    FROM brt_validations
    UNION ALL BY NAME
    SELECT 'bus_transactions' AS source_name, COLUMNS('^_'), [NULL] AS id,
        to_json(row(*COLUMNS('^[^_]'))) AS content
    FROM bus_transactions
    UNION ALL BY NAME
    SELECT 'cable_boardings' AS source_name, COLUMNS('^_'), [boarding_id] AS id,
        to_json(row(*COLUMNS('^[^_]'))) AS content
    FROM cable_boardings
    UNION ALL BY NAME
    SELECT 'rail_trips' AS source_name, COLUMNS('^_'), [trip_id] AS id,
        to_json(row(*COLUMNS('^[^_]'))) AS content, exit_point IS NULL AS open, duration_s
    FROM rail_trips
    UNION ALL BY NAME
    SELECT 'registry_log' AS source_name, COLUMNS('^_'), [seq] AS id,
        to_json(row(*COLUMNS('^[^_]'))) AS content
    FROM registry_log
),
compared AS (
    SELECT *, content <> min(content) OVER (PARTITION BY source_name, id) AS differs FROM records
)
SELECT source_name, count(content) AS row_count, count(DISTINCT _file_hash) AS file_count,
    (SELECT count(*) FROM malformed_lines AS m WHERE m.source_name = feeds.source_name)
        AS malformed_rows,
    count(content)
        - count(_file_hash || _source_line_number || _source_file || _batch_id || _ingested_at)
        AS incomplete_lineage,
    count(content) - count(DISTINCT _file_hash || ':' || _source_line_number)
        AS technical_duplicates,
    count(content) - count(DISTINCT content) AS exact_duplicates,
    IF(source_name <> 'bus_transactions', count(content) - count(DISTINCT id), NULL) AS repeated_ids,
    IF(source_name <> 'bus_transactions', count(DISTINCT id) FILTER (differs), NULL)
        AS conflicting_ids,
    IF(source_name = 'rail_trips', count(*) FILTER (open), NULL) AS no_exit,
    IF(source_name = 'rail_trips', count(*) FILTER (open AND duration_s IS NULL), NULL)
        AS no_exit_no_duration
FROM unnest(['brt_validations', 'bus_transactions', 'cable_boardings', 'rail_trips', 'registry_log'])
    AS feeds(source_name)
LEFT JOIN compared USING (source_name)
GROUP BY source_name
