SELECT zone_id AS entry_zone_id, exit_zone_id, count(*) AS trips,
    sum(duration_s)::BIGINT AS duration_s, sum(amount)::DECIMAL(20, 2) AS amount,
    sum(duration_s) / trips / 60 AS mean_minutes, 100 * trips / sum(trips) OVER () AS share_pct,
    (row_number() OVER (ORDER BY trips DESC, zone_id, exit_zone_id))::INTEGER AS place
FROM boarding_details
WHERE operator_code = 'MR'
GROUP BY zone_id, exit_zone_id
