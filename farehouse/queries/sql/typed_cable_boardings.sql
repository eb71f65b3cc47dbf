SELECT _file_hash, _source_line_number, _ingested_at,
    trim(boarding_id, ' ') AS event_id, trim(user_hash, ' ') AS rider_key,
    trim(station_code, ' ') AS station_id,
    CASE WHEN regexp_full_match(cabin_number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(try_cast(cabin_number AS DECIMAL(30, 0)) AS INTEGER) END AS cabin_number,
    CASE WHEN regexp_full_match(timestamp_utc, ' *\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}Z *')
        THEN try_strptime(trim(timestamp_utc, ' '), '%Y-%m-%dT%H:%M:%SZ') END AS ts_utc,
    ts_utc - INTERVAL 6 HOUR AS ts_local,
    CASE WHEN regexp_full_match(fare, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(fare AS DECIMAL(10, 2)) END AS amount
FROM cable_boardings
