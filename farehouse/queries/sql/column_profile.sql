SELECT source_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    100 * null_count / row_count AS null_pct,
    count(*) FILTER (value IN ('NULL', 'null', 'None', 'N/A', 'NA', 'nan', 'NaN', '-', '--', '?'))
        AS sentinel_count,
    count(DISTINCT value) AS distinct_values, distinct_values = row_count AS is_unique,
    count(*) FILTER (regexp_full_match(value, ' *[+-]?\d+ *')) AS integer_values,
    count(*) FILTER (regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
        AS numeric_values,
    count(*) FILTER (regexp_full_match(value, ' *0\d+ *')) AS leading_zero_values,
    CASE WHEN integer_values > 0.99 * count(value) THEN 'integer'
        WHEN numeric_values > 0.99 * count(value) THEN 'number' ELSE 'text' END AS inferred_type
FROM raw_cells
GROUP BY source_name, column_name
