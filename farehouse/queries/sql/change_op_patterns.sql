SELECT (row_number() OVER (ORDER BY count(*) DESC, op_pattern))::INTEGER AS place, op_pattern,
    count(*) AS cards, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT string_agg(op, '>' ORDER BY step) AS op_pattern FROM accepted_changes GROUP BY card)
GROUP BY op_pattern
QUALIFY place <= 15
