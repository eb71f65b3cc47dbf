SELECT _file_hash, _source_line_number, _ingested_at,
    trim(num_tarjeta, ' ') AS rider_key, nullif(trim(cod_parada, ' '), '') AS station_id,
    trim(ruta, ' ') AS route, trim(cod_estado, ' ') AS kind,
    CASE WHEN regexp_full_match(fecha, ' *\d\d?/\d\d?/\d{4} *')
        AND regexp_full_match(hora, ' *\d\d?(:\d\d?){2} *')
        THEN try_strptime(trim(fecha, ' ') || ' ' || trim(hora, ' '), '%d/%m/%Y %H:%M:%S')
    END AS ts_local,
    (CASE WHEN regexp_full_match(monto_centavos, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(try_cast(monto_centavos AS DECIMAL(30, 0)) AS INTEGER) END
        * 0.01)::DECIMAL(10, 2) AS amount,
    [trim(fecha, ' '), trim(hora, ' '), trim(monto_centavos, ' ')] AS texts
FROM bus_transactions
