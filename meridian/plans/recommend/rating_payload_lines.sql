-- Typed (user, business, rating) rows of posted payload lines; malformed and non-finite lines dropped.
WITH lines AS (
    SELECT payload_id, user_id, CAST(i AS INTEGER) AS line_no, string_split(payload, chr(10))[i] AS line
    FROM (SELECT payload_id, user_id, payload,
                 unnest(range(1, len(string_split(payload, chr(10))) + 1)) AS i
          FROM rating_payloads WHERE payload IS NOT NULL)
), fields AS (
    SELECT payload_id, line_no, user_id, string_split(line, ',') AS f FROM lines
), trimmed AS (
    SELECT payload_id, line_no, user_id,
           regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS id_text,
           regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS rating_text
    FROM fields WHERE len(f) >= 2
), typed AS (
    SELECT payload_id, line_no, user_id,
           CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS business_id,
           TRY_CAST(rating_text AS DOUBLE) AS rating
    FROM trimmed
)
SELECT payload_id, line_no, user_id, business_id, rating FROM typed
WHERE business_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)
