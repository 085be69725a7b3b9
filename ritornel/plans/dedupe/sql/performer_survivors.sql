SELECT performer_id,
    min(performer_id) OVER (PARTITION BY lower(strip_accents(performer_name))) AS kept_id
FROM performer
