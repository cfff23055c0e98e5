-- Twenty languages with the most distinct authors.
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
), members AS (
    SELECT DISTINCT l AS lang, au AS author
    FROM (SELECT unnest(list_distinct(langs)) AS l, authors FROM records) x, unnest(x.authors) AS t(au)
)
SELECT CAST(row_number() OVER (ORDER BY n_authors DESC, lang ASC) AS INTEGER) AS rank, lang, n_authors
FROM (SELECT lang, count(*)::BIGINT AS n_authors FROM members GROUP BY lang)
ORDER BY n_authors DESC, lang ASC LIMIT 20
