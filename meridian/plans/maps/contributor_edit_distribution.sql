-- Number of contributors with exactly n documents.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, kind ORDER BY version DESC) AS rn
        FROM map_elements WHERE kind IN ('node', 'way'))
    WHERE rn = 1
), tag_rows AS (
    SELECT id, kind, i, tags[i].k AS k, tags[i].v AS v
    FROM (SELECT id, kind, tags, unnest(range(1, len(tags) + 1)) AS i FROM latest WHERE tags IS NOT NULL)
), kept AS (
    SELECT id, kind, k, arg_max(v, i) AS v FROM tag_rows
    WHERE k IS NOT NULL AND NOT regexp_matches(k, '[=+/&<>;''"?%#$@,. \t\r\n]') AND NOT regexp_matches(k, ':.*:')
    GROUP BY id, kind, k
), docs AS (
    SELECT l.id, l.kind AS type, l.uid, l.user, l.lat, l.lon,
           max(CASE WHEN t.k = 'addr:street' THEN t.v END) AS street,
           max(CASE WHEN t.k = 'addr:city' THEN t.v END) AS city,
           max(CASE WHEN t.k = 'addr:postcode' THEN t.v END) AS postcode,
           max(CASE WHEN t.k = 'amenity' THEN t.v END) AS amenity,
           bool_or(t.k = 'amenity') AS has_amenity,
           max(CASE WHEN t.k = 'name' THEN t.v END) AS name,
           bool_or(t.k = 'name') AS has_name,
           max(CASE WHEN t.k = 'cuisine' THEN t.v END) AS cuisine
    FROM latest l LEFT JOIN kept t ON t.id = l.id AND t.kind = l.kind
    GROUP BY l.id, l.kind, l.uid, l.user, l.lat, l.lon
)
SELECT n AS n_edits, count(*)::BIGINT AS n_contributors
FROM (SELECT "user", count(*)::BIGINT AS n FROM docs WHERE "user" IS NOT NULL GROUP BY "user") GROUP BY n
