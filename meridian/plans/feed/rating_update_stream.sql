-- Statistics over base ratings plus every valid posted payload rating (a bag).
WITH lines AS (
    SELECT user_id, string_split(payload, chr(10))[i] AS line
    FROM (SELECT user_id, payload, unnest(range(1, len(string_split(payload, chr(10))) + 1)) AS i
          FROM rating_payloads WHERE payload IS NOT NULL)
), fields AS (
    SELECT user_id, string_split(line, ',') AS f FROM lines
), trimmed AS (
    SELECT user_id, regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS id_text,
           regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS rating_text
    FROM fields WHERE len(f) >= 2
), typed AS (
    SELECT CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS business_id,
           TRY_CAST(rating_text AS DOUBLE) AS stars
    FROM trimmed
), bag AS (
    SELECT business_id, stars FROM ratings WHERE stars IS NOT NULL
    UNION ALL
    SELECT business_id, stars FROM typed
    WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND NOT isinf(stars)
)
SELECT business_id, count(*)::BIGINT AS n_ratings, avg(stars) AS avg_rating FROM bag GROUP BY business_id
