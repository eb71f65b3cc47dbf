SELECT max(cutoff_date) AS cutoff_date, count(*) AS persons,
    count(*) FILTER (trips_30d > 0) AS active_30d,
    100 * active_30d / nullif(persons, 0) AS active_pct,
    avg(trips_total) AS mean_trips, quantile_cont(trips_total, 0.5) AS median_trips,
    avg(n_modes) AS mean_modes, avg(total_spend) AS mean_spend, 100 * avg(peak_share) AS peak_pct
FROM rider_features
