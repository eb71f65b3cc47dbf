SELECT *, lag(operator_code) OVER timeline AS from_operator,
    lag(station_id) OVER timeline AS from_station,
    coalesce(
        lag(operator_code) OVER timeline <> operator_code
        AND date_trunc('minute', ts_local) - date_trunc('minute', lag(ts_local) OVER timeline)
            <= INTERVAL 60 MINUTE,
        false
    ) AS is_change
FROM unified_events
WINDOW timeline AS (PARTITION BY person_id ORDER BY ts_local, event_sk)
