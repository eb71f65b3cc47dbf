SELECT from_operator, operator_code AS to_operator, event_hour,
    count(*) AS transfers, count(DISTINCT person_id) AS persons
FROM consecutive_boardings
WHERE is_change
GROUP BY ALL
