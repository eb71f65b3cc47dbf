SELECT operator_code, count(format) AS row_count, count(format) - count(key) AS null_keys,
    count(DISTINCT key) AS distinct_keys,
    count(DISTINCT upper(trim(key, ' '))) AS distinct_normalized,
    count(*) FILTER (key LIKE ' %' OR key LIKE '% ') AS padded_rows,
    100 * avg(is_well_formed::INTEGER) AS well_formed_pct
FROM unnest(['TM', 'TU', 'AM', 'MR']) AS operators(operator_code)
LEFT JOIN raw_keys USING (operator_code)
GROUP BY ALL
