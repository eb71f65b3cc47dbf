WITH rides AS (
    SELECT rider_key AS card, ts_local, amount,
        (SELECT max(version_no) FROM registry_history AS h
            WHERE h.card = rider_key AND valid_from_ts <= ts_local) AS version_no,
        rider_key IN (SELECT card FROM registry_history) AS is_known
    FROM stage_brt_validations
    WHERE reject_rules = ''
)
SELECT date_trunc('month', ts_local)::DATE AS month_start,
    CASE WHEN active THEN 'active' WHEN NOT active THEN 'deleted'
        WHEN is_known THEN 'not_yet' ELSE 'unregistered' END AS registry_state,
    profile, count(*) AS boardings, count(DISTINCT card) AS cards,
    sum(amount)::DECIMAL(20, 2) AS amount
FROM rides
LEFT JOIN registry_history USING (card, version_no)
GROUP BY ALL
