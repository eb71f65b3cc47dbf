WITH listed(source_name, rejects, warnings) AS (VALUES
    ('brt_validations', ['duplicado_torniquete'],
        ['posible_doble_lectura', 'estacion_sin_catalogo', 'tarjeta_sin_padron']),
    ('bus_transactions', ['cod_parada_nulo', 'duplicado_exacto'], ['parada_sin_catalogo']),
    ('cable_boardings', ['duplicado_boarding'], ['estacion_sin_catalogo']),
    ('rail_trips', ['viaje_sin_salida', 'salida_antes_de_entrada', 'duplicado_viaje'],
        ['duracion_no_coincide', 'estacion_sin_catalogo']),
    ('registry_log',
        ['llave_centinela', 'llave_formato_no_tm', 'operacion_desconocida', 'secuencia_invalida'], [])
),
rules AS (
    SELECT source_name, unnest(rejects) AS rule_name, 'rechazo' AS severity FROM listed
    UNION ALL
    SELECT source_name,
        unnest(['llave_formato_invalido', 'fecha_invalida', 'fecha_futura', 'monto_invalido']),
        'rechazo'
    FROM listed WHERE source_name <> 'registry_log'
    UNION ALL
    SELECT source_name, unnest(warnings), 'advertencia' FROM listed
)
SELECT source_name, rule_name, severity,
    count(reject_rules) AS evaluated,
    count(*) FILTER (rule_name IN split(reject_rules || ',' || warn_rules, ',')) AS affected,
    count(*) FILTER (rule_name = split_part(reject_rules, ',', 1)) AS quarantined,
    ((200000 * affected + evaluated) // nullif(2 * evaluated, 0) * 0.001)::DECIMAL(6, 3)
        AS affected_pct
FROM rules
LEFT JOIN row_verdicts USING (source_name)
GROUP BY source_name, rule_name, severity
