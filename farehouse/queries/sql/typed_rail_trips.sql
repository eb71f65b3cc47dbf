SELECT _file_hash, _source_line_number, _ingested_at,
    trim(trip_id, ' ') AS event_id, trim(card, ' ') AS rider_key,
    trim(entry_point.station, ' ') AS station_id,
    CASE WHEN regexp_full_match(entry_point.ts, ' *\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2} *')
        THEN try_strptime(trim(entry_point.ts, ' '), '%Y-%m-%dT%H:%M:%S') END AS ts_local,
    trim(exit_point.station, ' ') AS exit_station_id,
    CASE WHEN regexp_full_match(exit_point.ts, ' *\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2} *')
        THEN try_strptime(trim(exit_point.ts, ' '), '%Y-%m-%dT%H:%M:%S') END AS exit_ts,
    CASE WHEN regexp_full_match(duration_s, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(try_cast(duration_s AS DECIMAL(30, 0)) AS INTEGER) END AS duration_s,
    CASE WHEN regexp_full_match(fare_gtq, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(fare_gtq AS DECIMAL(10, 2)) END AS amount
FROM rail_trips
