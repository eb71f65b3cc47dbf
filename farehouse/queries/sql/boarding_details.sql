SELECT md5(concat_ws(':', e.operator_code, _file_hash, _source_line_number)) AS event_sk, e.*,
    rider_sk, person_id, ts_local::DATE AS event_date, hour(ts_local)::INTEGER AS event_hour,
    e.operator_code = 'TM' AND upper(kind) = 'TRANSBORDO' AS is_transfer,
    gate.station_sk, coalesce(gate.zone_id, -1) AS zone_id,
    far.station_sk AS exit_station_sk, coalesce(far.zone_id, -1) AS exit_zone_id,
    abs(gate.km - far.km) AS distance_km
FROM staged_events AS e
JOIN rider_identity AS i ON i.operator_code = e.operator_code AND raw_key = rider_key
LEFT JOIN dim_station AS gate
    ON gate.operator_code = e.operator_code AND gate.station_id = e.station_id
LEFT JOIN dim_station AS far
    ON far.operator_code = e.operator_code AND far.station_id = exit_station_id
WHERE reject_rules = ''
