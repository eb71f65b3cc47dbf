WITH hours AS (
    SELECT h::INTEGER AS hour_sk,
        ['madrugada', 'manana', 'mediodia', 'tarde', 'noche'][
            len([first FOR first IN [0, 5, 12, 14, 19] IF first <= h])
        ] AS day_band,
        count(event_sk) AS boardings,
        boardings > 0 AND boardings >= 1.5 * avg(nullif(boardings, 0)) OVER () AS is_peak
    FROM range(24) AS clock(h)
    LEFT JOIN unified_events ON event_hour = h
    GROUP BY h
)
SELECT *, 100 * boardings / nullif(sum(boardings) OVER (), 0) AS share_pct,
    100 * sum(IF(is_peak, boardings, 0)) OVER () / nullif(sum(boardings) OVER (), 0)
        AS peak_total_pct
FROM hours
