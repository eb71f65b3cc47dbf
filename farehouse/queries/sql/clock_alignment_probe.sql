WITH times(series, text, moment) AS (
    SELECT 'TM', fecha_hora, ts_local
    FROM brt_validations JOIN typed_brt_validations USING (_file_hash, _source_line_number)
    UNION ALL
    SELECT 'TU', hora, CASE WHEN regexp_full_match(hora, ' *\d\d?(:\d\d?){2} *')
        THEN try_strptime(trim(hora, ' '), '%H:%M:%S') END
    FROM bus_transactions
    UNION ALL
    SELECT 'MR', entry_point.ts, ts_local
    FROM rail_trips JOIN typed_rail_trips USING (_file_hash, _source_line_number)
    UNION ALL
    SELECT unnest(['AM_UTC', 'AM']), timestamp_utc, unnest([ts_utc, ts_local])
    FROM cable_boardings JOIN typed_cable_boardings USING (_file_hash, _source_line_number)
)
SELECT series, coalesce(hour(moment), -1)::INTEGER AS clock_hour, count(*) AS row_count,
    nullif(count(moment), 0) / sum(count(moment)) OVER (PARTITION BY series) AS hour_share,
    count(*) FILTER (regexp_matches(text, 'Z *$')) AS z_suffix,
    count(*) FILTER (regexp_matches(text, '[+-]\d\d:?\d\d *$')) AS offset_suffix
FROM times
GROUP BY series, clock_hour
