SELECT 'TM' AS operator_code, 'brt_validations' AS source_name, trim(linea, ' ') AS line_name,
    COLUMNS('^_') FROM brt_validations
UNION ALL SELECT 'TU', 'bus_transactions', trim(ruta, ' '), COLUMNS('^_') FROM bus_transactions
UNION ALL SELECT 'AM', 'cable_boardings', trim(axis, ' '), COLUMNS('^_') FROM cable_boardings
UNION ALL SELECT 'MR', 'rail_trips', NULL, COLUMNS('^_') FROM rail_trips
