SELECT from_operator, to_operator, sum(transfers)::BIGINT AS transfers,
    100 * sum(transfers) / (SELECT sum(transfers) FROM inferred_transfers) AS share_pct,
    first(event_hour ORDER BY transfers DESC, event_hour) AS busiest_hour
FROM inferred_transfers
GROUP BY from_operator, to_operator
