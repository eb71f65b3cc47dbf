SELECT array_to_string(modes, '+') AS combination, len(modes)::INTEGER AS n_modes,
    count(*) AS persons, sum(rides)::BIGINT AS boardings, avg(rides) AS boardings_per_person
FROM (
    SELECT list_sort(list(DISTINCT operator_code)) AS modes, count(*) AS rides
    FROM unified_events
    GROUP BY person_id
)
GROUP BY modes
