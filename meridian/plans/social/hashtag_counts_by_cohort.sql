-- Thirty most frequent hashtags within each bank cohort.
WITH stripped AS (SELECT post_id, regexp_replace(full_text, 'ADDRESS|Name|INTERNET|twit_hndl_?|PHONE', '', 'g') AS text FROM posts), tags AS (
    SELECT post_id, lower(unnest(regexp_extract_all(text, '#\s?([\p{L}\p{Nd}_]+)', 1))) AS tag FROM stripped
), groups AS (
    SELECT DISTINCT post_id, cohort FROM (
        SELECT post_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+')) AS cohort FROM stripped)
    WHERE cohort IN ('norvabank', 'kestrelbank', 'pellbank', 'tarnbank')
), counted AS (
    SELECT g.cohort, t.tag, count(*)::BIGINT AS n FROM tags t JOIN groups g ON g.post_id = t.post_id GROUP BY g.cohort, t.tag
)
SELECT cohort, rank, tag, n FROM (
    SELECT cohort, CAST(row_number() OVER (PARTITION BY cohort ORDER BY n DESC, tag ASC) AS INTEGER) AS rank, tag, n
    FROM counted) WHERE rank <= 30
