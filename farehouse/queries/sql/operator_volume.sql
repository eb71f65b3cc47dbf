SELECT operator_code, count(*) AS boardings, count(*) FILTER (NOT is_transfer) AS trips,
    count(*) FILTER (is_transfer) AS own_transfers, sum(amount)::DECIMAL(20, 2) AS amount,
    count(DISTINCT person_id) AS persons, min(event_date) AS first_day, max(event_date) AS last_day,
    count(*) FILTER (zone_id = -1) AS unmapped, avg(amount) AS mean_fare,
    100 * own_transfers / boardings AS own_transfer_pct, 100 * unmapped / boardings AS unmapped_pct,
    100 * boardings / sum(boardings) OVER () AS share_pct
FROM unified_events
GROUP BY operator_code
