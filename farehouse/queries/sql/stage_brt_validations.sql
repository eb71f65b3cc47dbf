SELECT * EXCLUDE (_ingested_at),
    concat_ws(',',
        IF(regexp_full_match(rider_key, 'TC-\d{8}'), NULL, 'llave_formato_invalido'),
        IF(ts_local IS NULL, 'fecha_invalida', NULL),
        IF(ts_local::DATE > _ingested_at::DATE, 'fecha_futura', NULL),
        IF(amount >= 0, NULL, 'monto_invalido'),
        IF(row_number() OVER same_id > 1, 'duplicado_torniquete', NULL)
    ) AS reject_rules,
    concat_ws(',',
        IF(lag(ts_local) OVER same_gate >= ts_local - INTERVAL 60 SECOND
            AND lag(event_id) OVER same_gate <> event_id, 'posible_doble_lectura', NULL),
        IF(station_id IN (SELECT station_id FROM dim_station WHERE operator_code = 'TM'),
            NULL, 'estacion_sin_catalogo'),
        IF(rider_key IN (SELECT card FROM accepted_changes), NULL, 'tarjeta_sin_padron')
    ) AS warn_rules
FROM typed_brt_validations
WINDOW
    same_id AS (PARTITION BY event_id ORDER BY _source_line_number, _file_hash),
    same_gate AS (
        PARTITION BY rider_key, station_id ORDER BY ts_local, _source_line_number, _file_hash
    )
