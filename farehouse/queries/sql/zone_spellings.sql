SELECT spelling, coalesce(min(zones.zone_id), -1) AS zone_id
FROM (
    SELECT trim(zone_text, ' ') AS spelling FROM station_catalog
    UNION
    SELECT trim(zona_residencia, ' ') FROM registry_log
)
LEFT JOIN zones ON zone_key = CASE
    WHEN regexp_full_match(lower(spelling), '(zona|zone|z)[[:space:]]*-?[[:space:]]*\d\d?')
        THEN 'zona ' || regexp_extract(spelling, '\d+')::INTEGER
    ELSE strip_accents(lower(spelling)) END
GROUP BY spelling
