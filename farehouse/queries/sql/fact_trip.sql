SELECT event_sk, operator_code, md5(event_date::VARCHAR) AS date_sk, event_hour AS hour_sk,
    station_sk AS entry_station_sk, exit_station_sk, rider_sk, 1 AS trips, duration_s, amount,
    distance_km, warn_rules LIKE '%duracion_no_coincide%' AS duration_mismatch,
    _file_hash, _source_line_number
FROM boarding_details
WHERE operator_code = 'MR'
