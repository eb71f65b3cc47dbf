SELECT card, version_no, profile, home_zone, home_zone_id, card_state, active,
    valid_from_seq, valid_from_ts
FROM registry_history
WHERE is_current
