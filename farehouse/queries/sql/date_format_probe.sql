WITH texts AS (
    SELECT IF(regexp_full_match(fecha, ' *\d\d?/\d\d?/\d{4} *'), trim(fecha, ' '), NULL) AS text
    FROM bus_transactions
),
readings AS (
    SELECT 'day_first' AS reading, try_strptime(text, '%d/%m/%Y')::DATE AS d FROM texts
    UNION ALL
    SELECT 'month_first', try_strptime(text, '%m/%d/%Y')::DATE FROM texts
)
SELECT reading, coalesce(strftime(d, '%Y-%m'), 'unreadable') AS year_month, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM texts) AS share_pct,
    min(d) AS first_day, max(d) AS last_day,
    count(*) FILTER (
        d < (SELECT opens FROM service_period) OR d > (SELECT closes FROM service_period)
    ) AS outside_period
FROM readings
GROUP BY reading, year_month
