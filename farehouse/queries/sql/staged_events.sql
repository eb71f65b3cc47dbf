SELECT 'TM' AS operator_code, * FROM stage_brt_validations
UNION ALL BY NAME
SELECT 'TU' AS operator_code, * FROM stage_bus_transactions
UNION ALL BY NAME
SELECT 'AM' AS operator_code, * FROM stage_cable_boardings
UNION ALL BY NAME
SELECT 'MR' AS operator_code, * FROM stage_rail_trips
