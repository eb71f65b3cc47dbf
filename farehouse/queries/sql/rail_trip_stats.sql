SELECT count(*) AS trips, count(*) - count(distance_km) AS trips_without_km,
    avg(duration_s) / 60 AS mean_minutes, avg(distance_km) AS mean_km, avg(amount) AS mean_fare,
    3600 * sum(distance_km) / nullif(sum(IF(distance_km IS NULL, 0, duration_s)), 0) AS speed_kmh
FROM fact_trip
