WITH times(source_name, text, iso_text, _ingested_at) AS (
    SELECT 'brt_validations', fecha_hora, fecha_hora, _ingested_at FROM brt_validations
    UNION ALL
    SELECT 'cable_boardings', timestamp_utc, timestamp_utc, _ingested_at FROM cable_boardings
    UNION ALL
    SELECT 'rail_trips', entry_point.ts, entry_point.ts, _ingested_at FROM rail_trips
    UNION ALL
    SELECT 'bus_transactions', hora,
        array_to_string(list_reverse(split(regexp_extract(fecha, '^ *(\d\d/\d\d/\d{4})', 1), '/')), '-'),
        _ingested_at
    FROM bus_transactions
),
days AS (SELECT *, nullif(regexp_extract(iso_text, '^ *(\d{4}-\d\d-\d\d)', 1), '') AS d FROM times)
SELECT *,
    coalesce(
        (SELECT partition_day NOT BETWEEN opens::VARCHAR AND closes::VARCHAR FROM service_period),
        false
    ) AS outside_period
FROM (
    SELECT source_name, coalesce(d, _ingested_at::DATE::VARCHAR) AS partition_day,
        count(*) AS row_count, count(*) - count(d) AS default_rows,
        min(text) AS first_text, max(text) AS last_text
    FROM days
    GROUP BY ALL
)
