WITH legs AS (
    SELECT *, row_number() OVER timeline AS step,
        count(*) FILTER (NOT is_change) OVER timeline AS journey
    FROM consecutive_boardings
    WINDOW timeline AS (PARTITION BY person_id ORDER BY ts_local, event_sk)
)
SELECT arg_min(event_sk, step) AS journey_sk, person_id,
    IF(count(*) = 1, min(operator_code), 'MULTI') AS operator_code,
    min(ts_local) AS start_ts, max(ts_local) AS last_ts,
    arg_min(zone_id, step) AS first_zone_id, arg_max(zone_id, step) AS last_zone_id,
    count(*) AS legs, sum(amount)::DECIMAL(20, 2) AS amount
FROM legs
GROUP BY person_id, journey
