WITH ranked AS (
    SELECT *, (row_number() OVER by_demand)::INTEGER AS place,
        sum(boardings) OVER by_demand AS running, sum(boardings) OVER () AS overall
    FROM zone_coverage
    WHERE zone_id <> -1
    WINDOW by_demand AS (ORDER BY boardings DESC, zone_id)
)
SELECT zone_id, place, boardings, stations, modes_served,
    100 * boardings / nullif(overall, 0) AS share_pct,
    100 * running / nullif(overall, 0) AS cumulative_pct,
    boardings / nullif(stations, 0) AS per_station,
    running - boardings < 0.5 * overall AS needed_for_50,
    running - boardings < 0.8 * overall AS needed_for_80
FROM ranked
