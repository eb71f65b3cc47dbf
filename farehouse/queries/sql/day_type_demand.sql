SELECT operator_code, day_type, count(DISTINCT event_date) AS day_count, count(*) AS boardings,
    boardings / day_count AS boardings_per_day
FROM (
    SELECT event_date, unnest([operator_code, 'ALL']) AS operator_code,
        unnest([IF(is_business_day, 'business', 'other'), weekday_name]) AS day_type
    FROM unified_events
    JOIN dim_date ON calendar_date = event_date
)
GROUP BY operator_code, day_type
