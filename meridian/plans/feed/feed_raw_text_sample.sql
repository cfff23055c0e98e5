-- Text of the first five delivered messages that parse; missing text as ''.
WITH parsed AS (
    SELECT seq, body ->> 'text' AS text,
           make_timestamp(CAST(round(CAST(body ->> 'created_at' AS DOUBLE) * 1000000) AS BIGINT)) AS created_at,
           json_transform(body -> 'geo', '{"type": "VARCHAR", "coordinates": ["DOUBLE"]}') AS geo,
           body ->> 'source' AS source
    FROM feed_messages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT seq, coalesce(text, '') AS text FROM parsed ORDER BY seq LIMIT 5
