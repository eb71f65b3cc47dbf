WITH rides AS (SELECT trim(tarjeta, ' ') AS key FROM brt_validations),
riding AS (SELECT DISTINCT key FROM rides WHERE key IS NOT NULL),
known AS (SELECT DISTINCT card AS key FROM stage_registry_log WHERE card IS NOT NULL),
rail_keys AS (FROM known WHERE regexp_full_match(key, 'MR\d{7}'))
SELECT
    (SELECT count(*) FROM riding) AS riding_keys,
    (SELECT count(*) FROM known) AS registry_keys,
    (SELECT count(*) FROM (FROM riding INTERSECT FROM known)) AS in_both,
    (SELECT count(*) FROM (FROM riding EXCEPT FROM known)) AS only_riding,
    (SELECT count(*) FROM (FROM known EXCEPT FROM riding)) AS only_registry,
    (SELECT 100 * avg((key IN (FROM known))::INTEGER) FROM riding) AS covered_pct,
    (SELECT count(*) FROM rides ANTI JOIN known USING (key)) AS rows_unregistered,
    (SELECT count(*) FROM rides JOIN registry_current ON card = key WHERE NOT active)
        AS rows_of_removed,
    (SELECT count(*) FROM rail_keys) AS rail_format_keys,
    (SELECT count(*) FROM rail_keys WHERE replace(key, 'MR', 'TC-0') IN (FROM riding)) AS with_twin
