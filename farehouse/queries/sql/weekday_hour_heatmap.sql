SELECT operator_code, (isodow(event_date) % 7)::INTEGER AS weekday_no, event_hour,
    strftime(event_date, '%A') AS weekday_name, count(*) AS boardings,
    count(*) FILTER (NOT is_transfer) AS trips, avg(amount) AS mean_fare
FROM unified_events
GROUP BY ALL
