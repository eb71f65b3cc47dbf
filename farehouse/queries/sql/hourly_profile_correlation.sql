WITH shares AS (
    SELECT operator_code, event_hour,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY operator_code) AS pct
    FROM unified_events
    GROUP BY operator_code, event_hour
),
side_by_side AS (
    SELECT a.operator_code || '-' || b.operator_code AS operator_pair, a.pct AS x, b.pct AS y
    FROM shares AS a
    JOIN shares AS b USING (event_hour)
)
SELECT operator_pair, count(x)::INTEGER AS shared_hours,
    IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation,
    max(abs(x - y)) AS max_gap_points
FROM unnest(['TM-TU', 'TM-AM', 'TM-MR', 'TU-AM', 'TU-MR', 'AM-MR']) AS pairs(operator_pair)
LEFT JOIN side_by_side USING (operator_pair)
GROUP BY operator_pair
