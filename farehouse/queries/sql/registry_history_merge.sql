SELECT card, version_no, profile, home_zone, home_zone_id, card_state, active,
    valid_from_seq, valid_to_seq, is_current
FROM registry_history
