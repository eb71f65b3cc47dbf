SELECT min(ts_local)::DATE AS opens, max(ts_local)::DATE AS closes
FROM stage_brt_validations
WHERE reject_rules = ''
