SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS num_words
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
