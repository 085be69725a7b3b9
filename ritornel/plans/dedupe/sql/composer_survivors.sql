SELECT composer_id,
    min(composer_id) OVER (PARTITION BY lower(strip_accents(composer_name))) AS kept_id
FROM composer
