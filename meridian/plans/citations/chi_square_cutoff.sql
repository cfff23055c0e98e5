-- Linearly interpolated 80th percentile of chi-square values.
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
), desc_sets AS (
    SELECT pmid, list_sort(list_distinct(list_filter(descriptors, lambda d: d IS NOT NULL))) AS ds FROM records
), pairs AS (
    SELECT x.a, y.b, count(*)::BIGINT AS n_ab
    FROM (SELECT pmid, unnest(ds) AS a FROM desc_sets) x
    JOIN (SELECT pmid, unnest(ds) AS b FROM desc_sets) y ON x.pmid = y.pmid AND x.a < y.b
    GROUP BY x.a, y.b
), term_counts AS (
    SELECT d AS term, count(*)::BIGINT AS n FROM (SELECT unnest(ds) AS d FROM desc_sets) GROUP BY d
), total AS (SELECT count(*)::BIGINT AS t FROM records
), scored AS (
    SELECT p.a, p.b, p.n_ab, ca.n AS n_a, cb.n AS n_b, total.t,
           CASE WHEN (ca.n::DOUBLE * cb.n::DOUBLE * (total.t::DOUBLE - ca.n::DOUBLE) * (total.t::DOUBLE - cb.n::DOUBLE)) <> 0
                THEN total.t::DOUBLE * greatest(0.0, abs(total.t::DOUBLE * p.n_ab::DOUBLE - ca.n::DOUBLE * cb.n::DOUBLE) - total.t::DOUBLE / 2.0)
                     * greatest(0.0, abs(total.t::DOUBLE * p.n_ab::DOUBLE - ca.n::DOUBLE * cb.n::DOUBLE) - total.t::DOUBLE / 2.0)
                     / (ca.n::DOUBLE * cb.n::DOUBLE * (total.t::DOUBLE - ca.n::DOUBLE) * (total.t::DOUBLE - cb.n::DOUBLE))
           END AS chi2
    FROM pairs p JOIN term_counts ca ON ca.term = p.a JOIN term_counts cb ON cb.term = p.b, total
)
SELECT 0.8::DOUBLE AS p, count(chi2)::BIGINT AS n, quantile_cont(chi2, 0.8) AS cutoff FROM scored
