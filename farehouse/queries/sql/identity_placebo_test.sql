WITH numbered AS (
    SELECT person_id, row_number() OVER (ORDER BY person_id) - 1 AS r, count(*) OVER () AS n
    FROM unified_events
    GROUP BY person_id
),
placebo AS (
    SELECT coalesce(
        lag(operator_code) OVER timeline <> operator_code
        AND date_trunc('minute', ts_local) - date_trunc('minute', lag(ts_local) OVER timeline)
            <= INTERVAL 60 MINUTE,
        false
    ) AS is_change
    FROM unified_events
    JOIN numbered USING (person_id)
    WINDOW timeline AS (
        PARTITION BY IF(operator_code = 'TM', r, (r + 7919) % n) ORDER BY ts_local, event_sk
    )
)
SELECT *, real_transfers / nullif(placebo_transfers, 0) AS ratio
FROM (
    SELECT (SELECT count(*) FROM numbered) AS persons,
        (SELECT count(*) FROM consecutive_boardings WHERE is_change) AS real_transfers,
        (SELECT count(*) FROM placebo WHERE is_change) AS placebo_transfers
)
