SELECT key_pattern, op, count(*) AS row_count, count(DISTINCT tarjeta) AS distinct_keys,
    count(*) - count(perfil) AS null_profile, count(*) - count(zona_residencia) AS null_zone,
    count(*) - count(estado) AS null_state,
    count(*) - count(coalesce(perfil, zona_residencia, estado)) AS no_body
FROM (
    SELECT tarjeta, perfil, zona_residencia, estado,
        IF(regexp_full_match(tarjeta, 'SIN-TARJETA|TC-\d{8}|MR\d{7}'),
            regexp_replace(tarjeta, '\d', '#', 'g'), 'OTRO') AS key_pattern,
        unnest([coalesce(staged.op, 'UNKNOWN'), 'ALL']) AS op
    FROM registry_log
    JOIN stage_registry_log AS staged USING (_file_hash, _source_line_number)
)
GROUP BY ALL
