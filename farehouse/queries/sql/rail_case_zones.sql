SELECT zone_id, zones.zone_name,
    zone_key IN ('zona 12', 'zona 8', 'zona 1', 'zona 6', 'zona 17') AS in_case,
    boardings_tm + boardings_tu + boardings_am AS other_boardings,
    boardings_mr AS rail_boardings, stations_mr AS rail_stations, stations_mr > 0 AS has_rail,
    (rank() OVER (ORDER BY other_boardings DESC))::INTEGER AS demand_rank,
    other_boardings / nullif(sum(other_boardings) OVER (), 0) AS demand_share,
    100 * boardings_mr / nullif(boardings, 0) AS rail_pct,
    IF(in_case, IF(has_rail, 'case_with_rail', 'case_without_rail'), 'outside_case') AS case_label
FROM zones
JOIN zone_coverage USING (zone_id)
WHERE zone_id <> -1
