SELECT 'brt_validations' AS source_name, column_name, value
FROM brt_validations UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
UNION ALL
SELECT 'bus_transactions' AS source_name, column_name, value
FROM bus_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
UNION ALL
SELECT 'cable_boardings' AS source_name, column_name, value
FROM cable_boardings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
UNION ALL
SELECT 'rail_trips' AS source_name, column_name, value
FROM (
    SELECT trip_id, card, fare_gtq, duration_s,
        entry_point.station AS "entry_point.station", entry_point.ts AS "entry_point.ts",
        exit_point.station AS "exit_point.station", exit_point.ts AS "exit_point.ts"
    FROM rail_trips
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
UNION ALL
SELECT 'registry_log' AS source_name, column_name, value
FROM registry_log UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
