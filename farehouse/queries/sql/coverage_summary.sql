SELECT zone_type,
    coalesce(nullif(array_to_string(list_where(
        ['TM', 'TU', 'AM', 'MR'],
        [stations_tm > 0, stations_tu > 0, stations_am > 0, stations_mr > 0]
    ), '+'), ''), '(ninguno)') AS modes_present,
    modes_served, count(*) AS zone_count, 100 * zone_count / sum(zone_count) OVER () AS zone_pct,
    count(*) FILTER (no_service) AS no_service, count(*) FILTER (no_use) AS no_use,
    count(*) FILTER (no_use AND NOT no_service) AS unused_with_station,
    sum(boardings)::BIGINT AS boardings, string_agg(zone_id, ',' ORDER BY zone_id) AS zone_ids
FROM zone_coverage
WHERE zone_id <> -1
GROUP BY zone_type, modes_present, modes_served
