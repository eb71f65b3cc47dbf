SELECT operator_count, count(*) AS persons
FROM (SELECT count(*)::INTEGER AS operator_count FROM rider_identity GROUP BY person_id)
GROUP BY ALL
