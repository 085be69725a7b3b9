WITH RECURSIVE variants AS (
    SELECT lower(strip_accents(performer_name)) AS variant, min(performer_id) AS id
    FROM performer GROUP BY ALL
), letters AS (
    SELECT id, variant, length(variant) AS size, unnest(range(1, length(variant) + 1)) AS place
    FROM variants WHERE length(variant) >= 8
), stems AS (
    SELECT *, variant[:place - 1] || variant[place + 1:] AS stem FROM letters
), pairs (a, b) AS (
    SELECT one.id, other.id FROM stems one JOIN stems other USING (stem, place)
    UNION
    SELECT stems.id, shorter.id
    FROM stems JOIN variants shorter ON shorter.variant = stem AND size > 8
), edges AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach (variant, reached) AS (
    SELECT variant, id FROM variants
    UNION
    SELECT variant, b FROM reach JOIN edges ON a = reached
)
SELECT member.performer_id, group_id, lowest.performer_name AS group_name,
    count(*) OVER whole_group AS group_size,
    count(DISTINCT variant) OVER whole_group AS num_variants
FROM (SELECT variant, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN performer member ON lower(strip_accents(member.performer_name)) = variant
JOIN performer lowest ON lowest.performer_id = group_id
WINDOW whole_group AS (PARTITION BY group_id)
