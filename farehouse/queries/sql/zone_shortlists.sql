WITH candidates(list_name, length, zone_id, measure) AS (
    SELECT 'busiest', 10, zone_id, boardings FROM zone_coverage
    UNION ALL
    SELECT 'single_mode', 15, zone_id, boardings FROM zone_coverage WHERE modes_served = 1
    UNION ALL
    SELECT 'other_mode_demand', 15, zone_id, other_boardings FROM rail_case_zones
    UNION ALL
    SELECT 'without_rail', 10, zone_id, other_boardings FROM rail_case_zones WHERE NOT has_rail
    UNION ALL
    SELECT 'home_cards', 12, home_zone_id, count(*) FROM registry_current WHERE active GROUP BY ALL
    UNION ALL
    SELECT 'usual_origin', 12, top_zone_id, count(*) FROM rider_features GROUP BY ALL
)
SELECT list_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY measure DESC, zone_id NULLS LAST))::INTEGER
        AS place,
    zone_id, measure, has_rail, in_case
FROM candidates
LEFT JOIN rail_case_zones USING (zone_id)
QUALIFY place <= length
