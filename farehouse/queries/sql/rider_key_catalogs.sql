SELECT operator_code, count(DISTINCT nullif(rider_key, '')) AS catalog_keys,
    count(DISTINCT rider_key) FILTER (reject_rules = '') AS accepted_keys
FROM (VALUES ('TU'), ('AM'), ('MR')) AS operators(operator_code)
LEFT JOIN staged_events USING (operator_code)
GROUP BY ALL
