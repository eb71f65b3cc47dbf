SELECT * EXCLUDE (_ingested_at, texts),
    concat_ws(',',
        IF(regexp_full_match(rider_key, '\d{10}'), NULL, 'llave_formato_invalido'),
        IF(ts_local IS NULL, 'fecha_invalida', NULL),
        IF(ts_local::DATE > _ingested_at::DATE, 'fecha_futura', NULL),
        IF(amount >= 0, NULL, 'monto_invalido'),
        IF(station_id IS NULL, 'cod_parada_nulo', NULL),
        IF(row_number() OVER same_record > 1, 'duplicado_exacto', NULL)
    ) AS reject_rules,
    IF(station_id IS NOT NULL
        AND station_id NOT IN (SELECT station_id FROM dim_station WHERE operator_code = 'TU'),
        'parada_sin_catalogo', '') AS warn_rules
FROM typed_bus_transactions
WINDOW same_record AS (
    PARTITION BY rider_key, station_id, route, kind, texts ORDER BY _source_line_number, _file_hash
)
