SELECT ts_local::DATE AS event_date, count(*) AS accepted_before,
    count(*) FILTER (kind IN ('7', '9')) AS declined, accepted_before - declined AS accepted_after,
    sum(amount)::DECIMAL(20, 2) AS amount_before,
    sum(IF(kind IN ('7', '9'), 0, amount))::DECIMAL(20, 2) AS amount_after
FROM stage_bus_transactions
WHERE reject_rules = ''
GROUP BY event_date
