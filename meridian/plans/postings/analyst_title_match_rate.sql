-- Returned postings whose title mentions data or analyst in any case.
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE regexp_matches(jobtitle, '(?i)data|analyst'))::BIGINT AS matched
FROM postings
