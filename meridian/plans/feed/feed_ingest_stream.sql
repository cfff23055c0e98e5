-- Tracked messages with four parsed fields.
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
)
SELECT seq, text, created_at, geo, source FROM tracked
