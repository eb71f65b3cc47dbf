SELECT * EXCLUDE (_ingested_at),
    concat_ws(',',
        IF(regexp_full_match(rider_key, '[0-9a-f]{12}'), NULL, 'llave_formato_invalido'),
        IF(ts_local IS NULL, 'fecha_invalida', NULL),
        IF(ts_local::DATE > _ingested_at::DATE, 'fecha_futura', NULL),
        IF(amount >= 0, NULL, 'monto_invalido'),
        IF(row_number() OVER same_id > 1, 'duplicado_boarding', NULL)
    ) AS reject_rules,
    IF(station_id IN (SELECT station_id FROM dim_station WHERE operator_code = 'AM'),
        '', 'estacion_sin_catalogo') AS warn_rules
FROM typed_cable_boardings
WINDOW same_id AS (PARTITION BY event_id ORDER BY _source_line_number, _file_hash)
