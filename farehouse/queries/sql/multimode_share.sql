WITH persons AS (
    SELECT identity_rule, count(DISTINCT operator_code)::INTEGER AS n_modes, count(*) AS rides
    FROM (
        SELECT operator_code, unnest(['numerica_compartida', 'solo_operador']) AS identity_rule,
            unnest([person_id, rider_sk]) AS person
        FROM unified_events
    )
    GROUP BY identity_rule, person
)
SELECT identity_rule, n_modes, count(*) AS persons, sum(rides)::BIGINT AS boardings,
    100 * count(*) / sum(count(*)) OVER reading AS share_pct,
    100 * sum(IF(n_modes > 1, count(*), 0)) OVER reading / sum(count(*)) OVER reading
        AS multimode_pct
FROM persons
GROUP BY identity_rule, n_modes
WINDOW reading AS (PARTITION BY identity_rule)
