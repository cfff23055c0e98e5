-- Post text with anonymisation markers deleted.
WITH stripped AS (SELECT post_id, regexp_replace(full_text, 'ADDRESS|Name|INTERNET|twit_hndl_?|PHONE', '', 'g') AS text FROM posts)
SELECT post_id, text FROM stripped
