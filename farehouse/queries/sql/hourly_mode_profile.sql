SELECT event_hour,
    count(*) FILTER (operator_code = 'TM') AS boardings_tm,
    count(*) FILTER (operator_code = 'TU') AS boardings_tu,
    count(*) FILTER (operator_code = 'AM') AS boardings_am,
    count(*) FILTER (operator_code = 'MR') AS boardings_mr,
    100 * nullif(boardings_tm, 0) / sum(boardings_tm) OVER () AS pct_tm,
    100 * nullif(boardings_tu, 0) / sum(boardings_tu) OVER () AS pct_tu,
    100 * nullif(boardings_am, 0) / sum(boardings_am) OVER () AS pct_am,
    100 * nullif(boardings_mr, 0) / sum(boardings_mr) OVER () AS pct_mr
FROM unified_events
GROUP BY event_hour
