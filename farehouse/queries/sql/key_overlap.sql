WITH numbers AS (
    SELECT DISTINCT name, ltrim(regexp_extract(key, '\d+'), '0') AS number
    FROM (
        SELECT operator_code AS name, key FROM raw_keys
        UNION ALL
        SELECT 'REGISTRY', tarjeta FROM registry_log
    )
    WHERE regexp_matches(key, '\d')
),
sizes AS (
    SELECT set_a, set_b,
        (SELECT count(*) FROM numbers WHERE name = set_a) AS size_a,
        (SELECT count(*) FROM numbers WHERE name = set_b) AS size_b,
        (SELECT count(*) FROM numbers AS a JOIN numbers AS b USING (number)
            WHERE a.name = set_a AND b.name = set_b) AS shared
    FROM (VALUES
        ('TM', 'REGISTRY'), ('TM', 'TU'), ('TM', 'MR'),
        ('REGISTRY', 'TU'), ('REGISTRY', 'MR'), ('TU', 'MR')
    ) AS pairs(set_a, set_b)
)
SELECT *, size_a - shared AS only_a, size_b - shared AS only_b,
    100 * shared / nullif(least(size_a, size_b), 0) AS shared_pct
FROM sizes
