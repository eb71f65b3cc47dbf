WITH things AS (
    SELECT zone_id, operator_code AS station_of, NULL AS boarding_of FROM dim_station
    UNION ALL
    SELECT zone_id, NULL, operator_code FROM unified_events
)
SELECT zone_id, zone_name, zone_type,
    count(*) FILTER (station_of = 'TM') AS stations_tm,
    count(*) FILTER (station_of = 'TU') AS stations_tu,
    count(*) FILTER (station_of = 'AM') AS stations_am,
    count(*) FILTER (station_of = 'MR') AS stations_mr,
    count(station_of) AS stations, count(DISTINCT station_of)::INTEGER AS modes_served,
    count(*) FILTER (boarding_of = 'TM') AS boardings_tm,
    count(*) FILTER (boarding_of = 'TU') AS boardings_tu,
    count(*) FILTER (boarding_of = 'AM') AS boardings_am,
    count(*) FILTER (boarding_of = 'MR') AS boardings_mr,
    count(boarding_of) AS boardings, stations = 0 AS no_service, boardings = 0 AS no_use
FROM zones
LEFT JOIN things USING (zone_id)
GROUP BY zone_id, zone_name, zone_type
