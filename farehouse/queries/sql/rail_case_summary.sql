WITH demand AS (
    SELECT count(*) AS zone_count, count(*) FILTER (has_rail) AS rail_zones,
        count(*) FILTER (in_case) AS case_zones,
        100 * sum(demand_share * has_rail::INTEGER) AS pct_with_rail,
        100 * sum(demand_share * in_case::INTEGER) AS pct_in_case,
        100 * sum(demand_share * (in_case AND NOT has_rail)::INTEGER) AS pct_case_without_rail
    FROM rail_case_zones
),
study AS (SELECT zone_id FROM rail_case_zones WHERE in_case),
rides AS (
    SELECT count(*) AS trips, count(*) FILTER (starts) AS from_case,
        count(*) FILTER (ends) AS to_case, count(*) FILTER (starts AND ends) AS within_case,
        count(*) FILTER (zone_id = exit_zone_id) AS same_zone
    FROM (
        SELECT *, zone_id IN (FROM study) AS starts, exit_zone_id IN (FROM study) AS ends
        FROM boarding_details
        WHERE operator_code = 'MR'
    )
)
SELECT * FROM demand POSITIONAL JOIN rides
