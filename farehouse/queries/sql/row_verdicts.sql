SELECT 'brt_validations' AS source_name, _file_hash, _source_line_number, reject_rules, warn_rules
FROM stage_brt_validations
UNION ALL
SELECT 'bus_transactions' AS source_name, _file_hash, _source_line_number, reject_rules, warn_rules
FROM stage_bus_transactions
UNION ALL
SELECT 'cable_boardings' AS source_name, _file_hash, _source_line_number, reject_rules, warn_rules
FROM stage_cable_boardings
UNION ALL
SELECT 'rail_trips' AS source_name, _file_hash, _source_line_number, reject_rules, warn_rules
FROM stage_rail_trips
UNION ALL
SELECT 'registry_log' AS source_name, _file_hash, _source_line_number, reject_rules, ''
FROM stage_registry_log
