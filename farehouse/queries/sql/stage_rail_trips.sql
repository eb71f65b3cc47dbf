WITH gates AS (SELECT station_id FROM dim_station WHERE operator_code = 'MR')
SELECT * EXCLUDE (_ingested_at),
    concat_ws(',',
        IF(regexp_full_match(rider_key, 'MR\d{7}'), NULL, 'llave_formato_invalido'),
        IF(ts_local IS NULL, 'fecha_invalida', NULL),
        IF(ts_local::DATE > _ingested_at::DATE, 'fecha_futura', NULL),
        IF(amount >= 0, NULL, 'monto_invalido'),
        IF(exit_ts IS NULL, 'viaje_sin_salida', NULL),
        IF(exit_ts < ts_local, 'salida_antes_de_entrada', NULL),
        IF(row_number() OVER same_id > 1, 'duplicado_viaje', NULL)
    ) AS reject_rules,
    concat_ws(',',
        IF(abs(epoch(exit_ts) - epoch(ts_local) - duration_s) > 1, 'duracion_no_coincide', NULL),
        IF(station_id IN (FROM gates) AND coalesce(exit_station_id, station_id) IN (FROM gates),
            NULL, 'estacion_sin_catalogo')
    ) AS warn_rules
FROM typed_rail_trips
WINDOW same_id AS (PARTITION BY event_id ORDER BY _source_line_number, _file_hash)
