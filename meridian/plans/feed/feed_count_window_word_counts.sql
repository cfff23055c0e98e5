-- Top 300 words per window of 200 consecutive delivery offsets.
WITH parsed AS (
    SELECT seq, body ->> 'text' AS text,
           make_timestamp(CAST(round(CAST(body ->> 'created_at' AS DOUBLE) * 1000000) AS BIGINT)) AS created_at,
           json_transform(body -> 'geo', '{"type": "VARCHAR", "coordinates": ["DOUBLE"]}') AS geo,
           body ->> 'source' AS source
    FROM feed_messages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), tracked AS (
    SELECT * FROM parsed
    WHERE text IS NOT NULL
      AND list_has_any(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'), ['python', 'programming'])
), words AS (
    SELECT seq, created_at, w AS word
    FROM (SELECT seq, created_at, unnest(regexp_split_to_array(lower(text), '\s+')) AS w FROM tracked),
         (SELECT [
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
        'yourselves', 'retweeted', 'basic', 'bad', 'fuck', 'shit', 'note', '&amp;', 'fart', '#python'] AS unwanted)
    WHERE length(w) >= 4 AND NOT contains(w, 'http') AND NOT list_contains(unwanted, w)
), counted AS (SELECT seq // 200 AS "window", word, count(*)::BIGINT AS n FROM words GROUP BY seq // 200, word)
SELECT "window", rank, word, n FROM (
    SELECT "window", CAST(row_number() OVER (PARTITION BY "window" ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
    FROM counted) WHERE rank <= 300
