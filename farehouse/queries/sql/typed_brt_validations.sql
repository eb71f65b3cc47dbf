SELECT _file_hash, _source_line_number, _ingested_at,
    trim(validacion_id, ' ') AS event_id, trim(tarjeta, ' ') AS rider_key,
    trim(estacion_id, ' ') AS station_id, trim(tipo, ' ') AS kind,
    CASE WHEN regexp_full_match(fecha_hora, ' *\d{4}(-\d\d?){2} \d\d?(:\d\d?){2} *')
        THEN try_strptime(trim(fecha_hora, ' '), '%Y-%m-%d %H:%M:%S') END AS ts_local,
    CASE WHEN regexp_full_match(tarifa, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(tarifa AS DECIMAL(10, 2)) END AS amount
FROM brt_validations
