-- 70/30 record split by key hash; weighted co-author edges per side.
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
), sided AS (
    SELECT pmid, authors,
           CASE WHEN ('0x' || substr(md5('42:' || pmid), 1, 8))::BIGINT / 4294967296.0 < 0.7
                THEN 'train' ELSE 'validation' END AS side,
           len(list_distinct(authors))::BIGINT AS n_authors,
           list_sort(list_distinct(authors)) AS au
    FROM records
), pairs AS (
    SELECT x.side, x.src, y.dst, x.n_authors, x.pmid
    FROM (SELECT side, pmid, n_authors, unnest(au) AS src FROM sided) x
    JOIN (SELECT pmid, unnest(au) AS dst FROM sided) y ON x.pmid = y.pmid AND x.src < y.dst
)
SELECT side, src, dst, arg_max(n_authors, TRY_CAST(pmid AS BIGINT)) AS weight
FROM pairs GROUP BY side, src, dst
