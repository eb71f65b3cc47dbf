WITH states AS (
    SELECT card, step, op, seq, commit_ts,
        IF(op <> 'DELETE',
            {'profile': profile, 'home_zone': home_zone, 'card_state': card_state, 'active': true},
            {
                'profile': arg_max(profile, step) FILTER (op <> 'DELETE') OVER so_far,
                'home_zone': arg_max(home_zone, step) FILTER (op <> 'DELETE') OVER so_far,
                'card_state': arg_max(card_state, step) FILTER (op <> 'DELETE') OVER so_far,
                'active': false
            }) AS state
    FROM accepted_changes
    WINDOW so_far AS (PARTITION BY card ORDER BY step)
),
openers AS (
    SELECT this.*, earlier.state.active AS was_active
    FROM states AS this
    LEFT JOIN states AS earlier ON earlier.card = this.card AND earlier.step = this.step - 1
    WHERE this.state IS DISTINCT FROM earlier.state
)
SELECT card, (row_number() OVER in_order)::INTEGER AS version_no,
    md5(card || ':' || seq) AS version_sk, state.profile, state.home_zone,
    coalesce(zone_id, -1) AS home_zone_id, state.card_state, state.active, op AS opened_by,
    seq AS valid_from_seq, commit_ts AS valid_from_ts,
    lead(seq) OVER in_order AS valid_to_seq, lead(commit_ts) OVER in_order AS valid_to_ts,
    lead(step) OVER in_order IS NULL AS is_current,
    step = 1 AND op <> 'INSERT' AS no_prior_insert,
    state.active AND NOT coalesce(was_active, true) AS reactivated
FROM openers
LEFT JOIN zone_spellings ON spelling = state.home_zone
WINDOW in_order AS (PARTITION BY card ORDER BY step)
