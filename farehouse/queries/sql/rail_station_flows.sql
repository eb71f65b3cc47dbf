WITH trips AS (FROM stage_rail_trips WHERE reject_rules = '')
SELECT station_id, station_name, zone_id, km,
    (SELECT count(*) FROM trips WHERE trips.station_id = gate.station_id) AS entries,
    (SELECT count(*) FROM trips WHERE trips.exit_station_id = gate.station_id) AS exits
FROM dim_station AS gate
WHERE operator_code = 'MR'
