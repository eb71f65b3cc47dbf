SELECT date_trunc('month', event_date)::DATE AS month_start, count(*) AS boardings,
    count(*) FILTER (NOT is_transfer) AS trips, trips AS trips_from_aggregate,
    count(DISTINCT event_date)::INTEGER AS days_with_data,
    boardings / days_with_data AS boardings_per_day,
    days_with_data = day(last_day(min(event_date))) AS is_complete
FROM unified_events
GROUP BY month_start
