-- Authors hashed 30% to validation; edges kept when both ends share a side.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY pmid
        ORDER BY len(coalesce(descriptors, []::VARCHAR[])) DESC, len(coalesce(authors, [])) DESC,
                 len(coalesce(keywords, []::VARCHAR[])) DESC, coalesce(descriptors, []::VARCHAR[]) ASC,
                 authors ASC NULLS FIRST, language ASC NULLS FIRST, coalesce(keywords, []::VARCHAR[]) ASC) AS rn
    FROM citations
), records AS (
    SELECT pmid,
           list_transform(authors, lambda a: CASE WHEN a.fore_name IS NULL THEN a.last_name
                                             ELSE a.last_name || ' ' || a.fore_name END) AS authors,
           CASE WHEN language IS NOT NULL AND length(language) % 3 = 0
                THEN [substr(language, 3 * i + 1, 3) FOR i IN range(length(language) // 3)]
                ELSE []::VARCHAR[] END AS langs,
           coalesce(descriptors, []::VARCHAR[]) AS descriptors,
           coalesce(keywords, []::VARCHAR[]) AS keywords
    FROM ranked
    WHERE rn = 1 AND authors IS NOT NULL AND len(authors) > 0
), sets AS (SELECT pmid, list_distinct(authors) AS au FROM records),
edges AS (
    SELECT DISTINCT x.a AS src, y.b AS dst
    FROM (SELECT pmid, unnest(au) AS a FROM sets) x JOIN (SELECT pmid, unnest(au) AS b FROM sets) y
      ON x.pmid = y.pmid AND x.a < y.b
), sides AS (
    SELECT a AS node,
           CASE WHEN ('0x' || substr(md5('42:' || a), 1, 8))::BIGINT / 4294967296.0 < 0.3
                THEN 'validation' ELSE 'train' END AS side
    FROM (SELECT DISTINCT unnest(authors) AS a FROM records)
)
SELECT s.side, e.src, e.dst FROM edges e JOIN sides s ON s.node = e.src JOIN sides d ON d.node = e.dst
WHERE s.side = d.side
