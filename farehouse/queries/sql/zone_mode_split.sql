SELECT zone_id, operator_code, zone_name, count(*) AS boardings,
    count(*) FILTER (NOT is_transfer) AS trips,
    100 * boardings / sum(boardings) OVER (PARTITION BY zone_id) AS share_pct,
    rank() OVER (PARTITION BY zone_id ORDER BY boardings DESC, operator_code) = 1 AS is_dominant
FROM unified_events
JOIN zones USING (zone_id)
WHERE zone_id <> -1
GROUP BY zone_id, operator_code, zone_name
