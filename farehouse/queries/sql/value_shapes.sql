SELECT source_name, column_name,
    (row_number() OVER (PARTITION BY source_name, column_name ORDER BY count(*) DESC, shape))::INTEGER
        AS place,
    shape, count(*) AS value_count
FROM (
    SELECT *, regexp_replace(regexp_replace(value, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape
    FROM raw_cells
    WHERE value IS NOT NULL
)
GROUP BY source_name, column_name, shape
QUALIFY place <= 10
