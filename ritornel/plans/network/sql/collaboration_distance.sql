WITH RECURSIVE pairs AS (${partner_pairs}), hub AS (
    SELECT performer_id AS hub_id
    FROM performer
    LEFT JOIN (FROM recording_performer SEMI JOIN recording USING (recording_id))
        USING (performer_id)
    GROUP BY performer_id
    ORDER BY count(DISTINCT recording_id) DESC, performer_id
    LIMIT 1
), reached (performer_id, distance, via_id) USING KEY (performer_id) AS (
    SELECT hub_id, 0, NULL::BIGINT FROM hub
    UNION ALL
    SELECT partner_id, min(distance) + 1, min(performer_id)
    FROM reached JOIN pairs USING (performer_id)
    WHERE partner_id NOT IN (SELECT performer_id FROM recurring.reached)
    GROUP BY partner_id
)
SELECT performer_id, (SELECT hub_id FROM hub) AS hub_id, distance, via_id
FROM performer LEFT JOIN reached USING (performer_id)
