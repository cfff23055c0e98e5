-- Co-author pairs with shared-record count and sorted distinct languages.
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
), sets AS (
    SELECT pmid, langs, list_sort(list_distinct(list_filter(authors, lambda a: a IS NOT NULL))) AS au FROM records
), pairs AS (
    SELECT x.pmid, x.src, y.dst, x.langs
    FROM (SELECT pmid, langs, unnest(au) AS src FROM sets) x
    JOIN (SELECT pmid, unnest(au) AS dst FROM sets) y ON x.pmid = y.pmid AND x.src < y.dst
)
SELECT p.src, p.dst, count(*)::BIGINT AS n_records,
       coalesce(list_sort(list_distinct(flatten(list(p.langs)))), []::VARCHAR[]) AS langs
FROM pairs p GROUP BY p.src, p.dst
