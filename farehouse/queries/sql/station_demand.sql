SELECT operator_code, station_id, station_name, line_name, dim_station.zone_id, lat, lon,
    count(event_sk) AS boardings, count(*) FILTER (NOT is_transfer) AS trips
FROM dim_station
LEFT JOIN unified_events USING (operator_code, station_id)
GROUP BY ALL
