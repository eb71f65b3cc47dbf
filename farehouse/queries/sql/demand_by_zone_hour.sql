SELECT event_date, event_hour, operator_code, zone_id, is_transfer,
    count(*) AS boardings, sum(amount)::DECIMAL(20, 2) AS amount
FROM unified_events
GROUP BY ALL
