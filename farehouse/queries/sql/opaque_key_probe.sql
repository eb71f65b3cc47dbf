WITH candidates(n) AS (
    FROM range(1, 100001)
    UNION
    SELECT try_cast(regexp_extract(key, '\d+') AS BIGINT)
    FROM raw_keys
    WHERE is_well_formed AND operator_code <> 'AM'
),
texts AS (
    SELECT unnest(['plain', 'tm', 'tu', 'mr', 'eight_digits']) AS key_form,
        printf(unnest(['%d', 'TC-%08d', '%010d', 'MR%07d', '%08d']), n) AS text
    FROM candidates
),
hashes AS (
    SELECT key_form, unnest(['md5', 'sha1', 'sha256']) AS hash_name,
        unnest([md5(text), sha1(text), sha256(text)]) AS digest
    FROM texts
)
SELECT hash_name, key_form,
    count(*) FILTER (digest[:12] IN (SELECT user_hash FROM cable_boardings)) AS hits
FROM hashes
GROUP BY ALL
