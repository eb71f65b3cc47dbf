SELECT _file_hash, _source_line_number,
    CASE WHEN regexp_full_match(seq, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(try_cast(seq AS DECIMAL(30, 0)) AS BIGINT) END AS seq,
    CASE WHEN regexp_full_match(commit_ts, ' *\d{4}(-\d\d?){2}[ T]\d\d?(:\d\d?){2} *')
        THEN try_strptime(replace(trim(commit_ts, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END
        AS commit_ts,
    [word FOR word IN ['INSERT', 'UPDATE', 'DELETE'] IF upper(trim(op, ' ')) ^@ word][1] AS op,
    trim(tarjeta, ' ') AS card, trim(perfil, ' ') AS profile,
    trim(zona_residencia, ' ') AS home_zone, trim(estado, ' ') AS card_state
FROM registry_log
