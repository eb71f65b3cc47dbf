WITH days AS (
    SELECT unnest(generate_series(
        min(valid_from_ts)::DATE, max(valid_from_ts)::DATE, INTERVAL 1 DAY
    ))::DATE AS snapshot_date
    FROM registry_history
),
standing AS (
    SELECT snapshot_date, card, max(version_no) AS version_no
    FROM days
    JOIN registry_history ON valid_from_ts::DATE <= snapshot_date
    GROUP BY ALL
)
SELECT snapshot_date, home_zone_id, profile, count(*) AS active_cards
FROM standing
JOIN registry_history USING (card, version_no)
WHERE active
GROUP BY ALL
