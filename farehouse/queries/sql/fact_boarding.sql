SELECT event_sk, operator_code, md5(event_date::VARCHAR) AS date_sk, event_hour AS hour_sk,
    station_sk, rider_sk, IF(operator_code = 'MR', 'ENTRADA', kind) AS event_kind,
    1 AS boardings, amount, _file_hash, _source_line_number
FROM boarding_details
