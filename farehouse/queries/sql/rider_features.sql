SELECT person_id, * EXCLUDE (person_id)
FROM features_by_cutoff
WHERE cutoff_date = (SELECT max(event_date) FROM unified_events)
