SELECT operator_code, trim(station_id, ' ') AS station_id,
    md5(operator_code || ':' || trim(station_id, ' ')) AS station_sk,
    station_name, line_name, spelling AS zone_text, coalesce(zone_id, -1) AS zone_id,
    CASE WHEN regexp_full_match(lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(lat AS DOUBLE))
        THEN try_cast(lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(lon AS DOUBLE))
        THEN try_cast(lon AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(km, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(km AS DOUBLE))
        THEN try_cast(km AS DOUBLE) END AS km
FROM newest_catalogs AS listed
LEFT JOIN zone_spellings ON spelling = trim(zone_text, ' ')
WHERE trim(station_id, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY operator_code, trim(listed.station_id, ' ')
    ORDER BY _source_line_number, _file_hash
) = 1
