SELECT card, seq AS last_seq, op AS last_op, active, now.profile, now.home_zone, now.card_state
FROM accepted_changes
JOIN registry_current AS now USING (card)
QUALIFY step = max(step) OVER (PARTITION BY card)
