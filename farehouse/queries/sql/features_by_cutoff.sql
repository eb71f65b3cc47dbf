WITH cutoffs AS (
    SELECT max(event_date) AS cutoff_date FROM unified_events
    UNION
    SELECT unnest([DATE '2025-03-31', DATE '2025-04-30', DATE '2025-05-31'])
),
seen AS (
    SELECT *, cutoff_date - event_date AS age, is_transfer = false AS is_trip
    FROM unified_events
    JOIN cutoffs ON event_date <= cutoff_date
),
hours AS (
    SELECT cutoff_date, event_hour,
        count(*) >= 1.5 * avg(count(*)) OVER (PARTITION BY cutoff_date) AS is_peak
    FROM seen
    GROUP BY cutoff_date, event_hour
),
weighed AS (
    SELECT *,
        count(*) FILTER (is_trip) OVER (PARTITION BY cutoff_date, person_id, operator_code) AS by_mode,
        count(*) FILTER (is_trip) OVER (PARTITION BY cutoff_date, person_id, zone_id) AS by_zone
    FROM seen
    JOIN hours USING (cutoff_date, event_hour)
)
SELECT cutoff_date, person_id,
    count(*) FILTER (is_trip AND age < 7) AS trips_7d,
    count(*) FILTER (is_trip AND age < 30) AS trips_30d,
    count(*) FILTER (is_trip AND age < 90) AS trips_90d,
    count(*) FILTER (is_trip) AS trips_total,
    count(DISTINCT event_date) AS active_days,
    count(DISTINCT operator_code)::INTEGER AS n_modes,
    min(age)::INTEGER AS days_since_last,
    first(operator_code ORDER BY by_mode DESC, operator_code) FILTER (is_trip) AS top_mode,
    first(zone_id ORDER BY by_zone DESC, zone_id) FILTER (is_trip AND zone_id <> -1) AS top_zone_id,
    avg(is_peak::INTEGER) FILTER (is_trip) AS peak_share,
    sum(amount)::DECIMAL(20, 2) AS total_spend,
    total_spend::DOUBLE / nullif(trips_total, 0) AS spend_per_trip
FROM weighed
GROUP BY cutoff_date, person_id
