-- Post-term counts over tokens longer than one character.
WITH stripped AS (SELECT post_id, regexp_replace(full_text, 'ADDRESS|Name|INTERNET|twit_hndl_?|PHONE', '', 'g') AS text FROM posts),
no_links AS (
    SELECT post_id, regexp_replace(regexp_replace(text, 'http\S*', '', 'g'), '@[\p{L}\p{Nd}_]*', '', 'g') AS t FROM stripped
), no_rt AS (
    -- A standalone RT is deleted; each pass can miss every other one of adjacent repeats, so four passes are made.
    SELECT post_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(t, '(^|[^\p{L}\p{Nd}_])[Rr][Tt]([^\p{L}\p{Nd}_]|$)', '\1\2', 'g'),
           '(^|[^\p{L}\p{Nd}_])[Rr][Tt]([^\p{L}\p{Nd}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{Nd}_])[Rr][Tt]([^\p{L}\p{Nd}_]|$)', '\1\2', 'g'), '(^|[^\p{L}\p{Nd}_])[Rr][Tt]([^\p{L}\p{Nd}_]|$)', '\1\2', 'g') AS t
    FROM no_links
), tokens AS (
    SELECT post_id,
           coalesce(list_filter(regexp_split_to_array(lower(t), '[^\p{L}\p{Nd}]+'),
                                lambda p: p <> '' AND NOT regexp_full_match(p, '\p{Nd}+') AND length(p) <> 2
                                          AND NOT list_contains(stop_words, p)), []::VARCHAR[]) AS tokens
    FROM no_rt, (SELECT [
        'a', 'about', 'above', 'after', 'again', 'against', 'all', 'am', 'an', 'and',
        'any', 'are', 'aren''t', 'as', 'at', 'be', 'because', 'been', 'before', 'being',
        'below', 'between', 'both', 'but', 'by', 'can', 'can''t', 'cannot', 'could', 'couldn''t',
        'did', 'didn''t', 'do', 'does', 'doesn''t', 'doing', 'don', 'don''t', 'down', 'during',
        'each', 'few', 'for', 'from', 'further', 'had', 'hadn''t', 'has', 'hasn''t', 'have',
        'haven''t', 'having', 'he', 'he''d', 'he''ll', 'he''s', 'her', 'here', 'here''s', 'hers',
        'herself', 'him', 'himself', 'his', 'how', 'how''s', 'i', 'i''d', 'i''ll', 'i''m',
        'i''ve', 'if', 'in', 'into', 'is', 'isn''t', 'it', 'it''s', 'its', 'itself',
        'just', 'let''s', 'me', 'more', 'most', 'mustn''t', 'my', 'myself', 'no', 'nor',
        'not', 'now', 'of', 'off', 'on', 'once', 'only', 'or', 'other', 'ought',
        'our', 'ours', 'ourselves', 'out', 'over', 'own', 's', 'same', 'shan''t', 'she',
        'she''d', 'she''ll', 'she''s', 'should', 'shouldn''t', 'so', 'some', 'such', 't', 'than',
        'that', 'that''s', 'the', 'their', 'theirs', 'them', 'themselves', 'then', 'there', 'there''s',
        'these', 'they', 'they''d', 'they''ll', 'they''re', 'they''ve', 'this', 'those', 'through', 'to',
        'too', 'under', 'until', 'up', 'very', 'was', 'wasn''t', 'we', 'we''d', 'we''ll',
        'we''re', 'we''ve', 'were', 'weren''t', 'what', 'what''s', 'when', 'when''s', 'where', 'where''s',
        'which', 'while', 'who', 'who''s', 'whom', 'why', 'why''s', 'will', 'with', 'won''t',
        'would', 'wouldn''t', 'you', 'you''d', 'you''ll', 'you''re', 'you''ve', 'your', 'yours', 'yourself',
        'yourselves', 'norvabank', 'kestrelbank', 'pellbank', 'tarnbank'] AS stop_words)
)
SELECT post_id, term, count(*)::BIGINT AS tf
FROM (SELECT post_id, unnest(tokens) AS term FROM tokens) WHERE length(term) > 1 GROUP BY post_id, term
