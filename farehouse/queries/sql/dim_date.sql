WITH days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS d
    FROM unified_events
)
SELECT d AS calendar_date, md5(d::VARCHAR) AS date_sk, year(d)::INTEGER AS year_no,
    month(d)::INTEGER AS month_no, day(d)::INTEGER AS day_no,
    (isodow(d) % 7)::INTEGER AS weekday_no, strftime(d, '%A') AS weekday_name,
    count(holiday_date) > 0 AS is_holiday, min(holiday_name) AS holiday_name,
    isodow(d) <= 5 AND count(holiday_date) = 0 AS is_business_day
FROM days
LEFT JOIN holidays ON holiday_date = d
GROUP BY d
