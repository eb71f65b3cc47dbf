WITH copies AS (
    SELECT 'TM' AS operator_code, _file_hash, _source_line_number, _ingested_at, [event_id] AS record
    FROM typed_brt_validations
    UNION ALL
    SELECT 'TU', _file_hash, _source_line_number, _ingested_at,
        [rider_key, station_id, route, kind] || texts
    FROM typed_bus_transactions
    UNION ALL
    SELECT 'AM', _file_hash, _source_line_number, _ingested_at, [event_id]
    FROM typed_cable_boardings
    UNION ALL
    SELECT 'MR', _file_hash, _source_line_number, _ingested_at, [event_id]
    FROM typed_rail_trips
),
moments AS (
    SELECT load_month, unnest([false, true]) AS is_after,
        unnest([load_month, load_month + INTERVAL 1 MONTH]) AS loaded_before
    FROM (SELECT DISTINCT date_trunc('month', _ingested_at)::DATE AS load_month FROM copies)
),
leading_copies AS (
    FROM copies
    JOIN moments ON _ingested_at < loaded_before
    QUALIFY row_number() OVER (
        PARTITION BY load_month, is_after, operator_code, record
        ORDER BY _source_line_number, _file_hash
    ) = 1
)
SELECT load_month, ts_local::DATE AS event_date, operator_code,
    count(*) FILTER (NOT is_after) AS boardings_before,
    count(*) FILTER (is_after) AS boardings_after,
    sum(IF(is_after, 0, amount))::DECIMAL(20, 2) AS amount_before,
    sum(IF(is_after, amount, 0))::DECIMAL(20, 2) AS amount_after
FROM leading_copies
JOIN staged_events USING (operator_code, _file_hash, _source_line_number)
WHERE reject_rules = '' OR reject_rules LIKE 'duplicado%'
GROUP BY load_month, event_date, operator_code
HAVING boardings_before <> boardings_after OR amount_before <> amount_after
