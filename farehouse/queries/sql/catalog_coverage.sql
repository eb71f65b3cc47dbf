WITH uses(station_column, operator_code) AS (VALUES
    ('brt_validations.estacion_id', 'TM'), ('bus_transactions.cod_parada', 'TU'),
    ('cable_boardings.station_code', 'AM'),
    ('rail_trips.entry_point.station', 'MR'), ('rail_trips.exit_point.station', 'MR')
),
candidates AS (
    SELECT *, unnest(range(7)) AS preference,
        unnest(['station_id', 'station_name', 'line_name', 'zone_text', 'lat', 'lon', 'km'])
            AS best_column
    FROM uses
),
used AS (SELECT DISTINCT source_name || '.' || column_name AS station_column, value FROM raw_cells),
listed AS (
    SELECT DISTINCT operator_code, best_column, value, true AS found
    FROM newest_catalogs
    UNPIVOT (value FOR best_column IN (station_id, station_name, line_name, zone_text, lat, lon, km))
)
SELECT station_column, best_column, count(value) AS distinct_values,
    count(value) - count(found) AS orphans,
    100 * count(found) / greatest(count(value), 1) AS coverage_pct,
    coalesce(array_to_string(min(value, 5) FILTER (found IS NULL), '|'), '') AS orphan_examples
FROM candidates
LEFT JOIN used USING (station_column)
LEFT JOIN listed USING (operator_code, best_column, value)
GROUP BY station_column, best_column, preference
QUALIFY row_number() OVER (PARTITION BY station_column ORDER BY orphans, preference) = 1
