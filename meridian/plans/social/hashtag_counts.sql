-- Thirty most frequent lower-cased hashtags.
WITH stripped AS (SELECT post_id, regexp_replace(full_text, 'ADDRESS|Name|INTERNET|twit_hndl_?|PHONE', '', 'g') AS text FROM posts), tags AS (
    SELECT lower(unnest(regexp_extract_all(text, '#\s?([\p{L}\p{Nd}_]+)', 1))) AS tag FROM stripped
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag ASC) AS INTEGER) AS rank, tag, n
FROM (SELECT tag, count(*)::BIGINT AS n FROM tags GROUP BY tag)
ORDER BY n DESC, tag ASC LIMIT 30
