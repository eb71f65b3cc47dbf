SELECT
    (SELECT count(*) FROM registry_log) AS changes,
    (SELECT count(*) FROM stage_registry_log WHERE reject_rules <> '') AS quarantined,
    (SELECT count(*) FROM accepted_changes) AS applied,
    (SELECT count(*) FROM accepted_changes WHERE op = 'INSERT') AS inserts,
    (SELECT count(*) FROM accepted_changes WHERE op = 'UPDATE') AS updates,
    (SELECT count(*) FROM accepted_changes WHERE op = 'DELETE') AS deletes,
    count(DISTINCT card) AS cards_before,
    count(*) FILTER (is_current AND active) AS cards_active,
    count(*) FILTER (is_current AND NOT active) AS cards_removed,
    count(DISTINCT card) FILTER (no_prior_insert) AS cards_without_insert,
    count(DISTINCT card) FILTER (reactivated) AS cards_reactivated,
    (SELECT count(*) FROM (
        SELECT card FROM accepted_changes GROUP BY card HAVING count(*) FILTER (op = 'INSERT') > 1
    )) AS cards_repeated_insert,
    count(*) AS versions
FROM registry_history
