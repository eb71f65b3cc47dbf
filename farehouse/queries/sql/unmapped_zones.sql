SELECT origin, zone_text, count(*) AS row_count
FROM (
    SELECT 'estacion' AS origin, zone_text, zone_id FROM dim_station
    UNION ALL
    SELECT 'padron', home_zone, home_zone_id FROM registry_history WHERE home_zone IS NOT NULL
)
WHERE zone_id = -1
GROUP BY ALL
