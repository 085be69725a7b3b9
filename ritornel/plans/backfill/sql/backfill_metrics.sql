SELECT count(*) AS num_searched, count(*) FILTER (num_candidates = 1) AS found_composer,
    count(*) FILTER (num_candidates > 1) AS found_more_than_one_composer
FROM (${backfill_composers})
