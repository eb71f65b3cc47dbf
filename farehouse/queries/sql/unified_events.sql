SELECT event_sk, operator_code, rider_sk, person_id, ts_local, event_date, event_hour, station_id,
    zone_id, amount, is_transfer, _file_hash, _source_line_number
FROM boarding_details
