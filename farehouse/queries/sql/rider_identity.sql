WITH keys AS (
    SELECT operator_code, rider_key AS raw_key FROM staged_events WHERE reject_rules = ''
    UNION
    SELECT 'TM', card FROM registry_history
)
SELECT operator_code, raw_key,
    sha256(concat_ws(':', $secret, operator_code, raw_key))[:20] AS rider_sk,
    IF(operator_code = 'AM', NULL, try_cast(regexp_extract(raw_key, '\d+') AS BIGINT))
        AS card_number,
    coalesce(sha256($secret || ':persona:' || card_number)[:20], rider_sk) AS person_id,
    IF(operator_code = 'AM', 'solo_operador', 'numerica_compartida') AS identity_rule,
    card IS NOT NULL AS in_registry, profile AS current_profile, active AS current_active
FROM keys
LEFT JOIN registry_current ON card = raw_key
