-- Messages read, unparseable bodies skipped, parsed messages without text, tracked messages kept.
WITH objects AS (
    SELECT body ->> 'text' AS text FROM feed_messages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), kept AS (
    SELECT count(*) FILTER (WHERE text IS NULL)::BIGINT AS n_without_text,
           count(*) FILTER (WHERE text IS NOT NULL
                            AND list_has_any(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'),
                                             ['python', 'programming']))::BIGINT AS n_kept,
           count(*) AS n_objects
    FROM objects
)
SELECT (SELECT count(*) FROM feed_messages)::BIGINT AS n_messages,
       ((SELECT count(*) FROM feed_messages) - n_objects)::BIGINT AS n_unparseable, n_without_text, n_kept
FROM kept
