WITH bronze(source_name, bronze_rows) AS (
    SELECT 'brt_validations', count(*) FROM brt_validations
    UNION ALL SELECT 'bus_transactions', count(*) FROM bus_transactions
    UNION ALL SELECT 'cable_boardings', count(*) FROM cable_boardings
    UNION ALL SELECT 'rail_trips', count(*) FROM rail_trips
    UNION ALL SELECT 'registry_log', count(*) FROM registry_log
),
per_feed AS (
    SELECT source_name, bronze_rows,
        count(*) FILTER (reject_rules = '') AS accepted_rows,
        count(*) FILTER (reject_rules <> '') AS quarantined_rows
    FROM bronze
    LEFT JOIN row_verdicts USING (source_name)
    GROUP BY ALL
)
SELECT coalesce(source_name, 'total') AS source_name, sum(COLUMNS('_rows'))::BIGINT,
    sum(bronze_rows - accepted_rows - quarantined_rows)::BIGINT AS difference
FROM per_feed
GROUP BY ROLLUP (source_name)
