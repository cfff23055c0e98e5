-- Posts in every bank cohort whose name is one of their lower-cased alphanumeric pieces.
WITH stripped AS (SELECT post_id, regexp_replace(full_text, 'ADDRESS|Name|INTERNET|twit_hndl_?|PHONE', '', 'g') AS text FROM posts)
SELECT DISTINCT post_id, cohort FROM (
    SELECT post_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+')) AS cohort FROM stripped)
WHERE cohort IN ('norvabank', 'kestrelbank', 'pellbank', 'tarnbank')
