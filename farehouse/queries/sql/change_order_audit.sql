WITH ordered AS (
    SELECT *, value < lag(value) OVER (
        PARTITION BY order_column, _file_hash ORDER BY _source_line_number
    ) AS is_inverted
    FROM (
        SELECT *, unnest(['seq', 'commit_ts']) AS order_column,
            unnest([seq, epoch_us(commit_ts)]) AS value
        FROM accepted_changes
    )
),
cards AS (
    SELECT order_column, card,
        string_agg(op[1], '' ORDER BY value NULLS LAST, step) AS ops,
        string_agg(op[1], '' ORDER BY step) AS ops_by_seq
    FROM ordered
    GROUP BY ALL
)
SELECT order_column, count(card) - count(value) AS missing,
    count(value) - count(DISTINCT value) AS repeats,
    count(value) - count(DISTINCT card || ':' || value) AS card_ties,
    count(*) FILTER (is_inverted) AS inversions,
    count(DISTINCT card) FILTER (ops NOT LIKE 'I%') AS no_initial_insert,
    count(DISTINCT card) FILTER (ops LIKE '%I%I%') AS repeated_insert,
    count(DISTINCT card) FILTER (ops LIKE '%D%D%') AS repeated_delete,
    count(DISTINCT card) FILTER (regexp_matches(ops, 'D[IU]')) AS change_after_delete,
    count(DISTINCT card) FILTER (ops <> ops_by_seq) AS other_pattern,
    count(DISTINCT card) FILTER (ops[-1] <> ops_by_seq[-1]) AS other_last_op
FROM unnest(['seq', 'commit_ts']) AS orders(order_column)
LEFT JOIN ordered USING (order_column)
LEFT JOIN (SELECT *, 1 AS step FROM cards) USING (order_column, card, step)
GROUP BY ALL
