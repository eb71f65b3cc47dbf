SELECT *, regexp_full_match(trim(key, ' '), format) AS is_well_formed
FROM (
    SELECT 'TM' AS operator_code, tarjeta AS key, 'TC-\d{8}' AS format FROM brt_validations
    UNION ALL SELECT 'TU', num_tarjeta, '\d{10}' FROM bus_transactions
    UNION ALL SELECT 'AM', user_hash, '[0-9a-f]{12}' FROM cable_boardings
    UNION ALL SELECT 'MR', card, 'MR\d{7}' FROM rail_trips
)
